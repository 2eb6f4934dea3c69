"""SQL expressions that split valid JSON into its members without a parser.

Spark's parser limits keys to 50,000 characters, cannot return values nested over 1,000 levels deep
as text, and rounds decimals. Splitting the raw text has no such limits and preserves precision, but
is many times slower. It is used for editing, and as a fallback for the rare inputs that the parser
cannot read losslessly.

Arguments and results are SQL strings. Spark builds each expression in one call, whereas the Column
API would need hundreds for these nested lambdas.
"""

from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from kerfline.functions.columns import sql_string

STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
STRING = f'"{STRING_CONTENT}"'
WHITE_SPACE = " \t\r\n"

NO_LIMIT = str(2**31 - 1)

_UP_TO_PUNCTUATION = rf'\G(?:{STRING}|[^"{{}}\[\],]++)*+[{{}}\[\],]'


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def strip_brackets(text: str) -> str:
    """Strip the outer brackets from a JSON object or array."""
    return (
        f"substring({_trim_whitespace(text)}, 2, length({_trim_whitespace(text)}) - 2)"
    )


def split_entries(text: str) -> str:
    """Split a JSON object or array at its top-level commas, with cost proportional to its length.

    The text is split into tokens that each end in a comma or bracket. A comma is top-level if half
    of the preceding brackets are closing ones. It is marked with U+0000, which cannot appear
    unescaped in valid JSON.
    """
    tokens = (
        f"regexp_extract_all({strip_brackets(text)} || ',', r'{_UP_TO_PUNCTUATION}', 0)"
    )
    non_closing_tokens = (
        "filter(pieces, piece -> right(piece.text, 1) NOT IN ('}', ']'))"
    )
    commas = f"""filter(
        transform({non_closing_tokens}, (piece, n) -> (piece AS piece, piece.place - n AS closed)),
        one -> endswith(one.piece.text, ','))"""
    top_level_commas = (
        f"filter({commas}, (comma, n) -> comma.piece.place - n = 2 * comma.closed)"
    )
    delimiters = f"transform({top_level_commas}, comma -> (comma.piece.place + 1 AS place, chr(0) AS text))"
    entries = let(
        "pieces",
        f"transform({tokens}, (text, place) -> (place AS place, text AS text))",
        f"split(array_join(sort_array(pieces || {delimiters}).text, ''), ',' || chr(0))",
    )
    return (
        f"array_remove(transform({entries}, entry -> {_trim_whitespace('entry')}), '')"
    )


def member_key(member: str) -> str:
    """Extract the decoded key of an object member returned by ``split_entries``."""
    return _decode_string(f"regexp_substr({member}, r'{STRING}')")


def member_value(member: str) -> str:
    """Extract the raw JSON value of an object member returned by ``split_entries``."""
    return rf"regexp_replace({member}, r'\A{STRING}\s*+:\s*+', '')"


def last_key_positions(keys: str) -> str:
    """Return the last occurrence of each key as ``(place, key)`` structs, sorted by position."""
    last_occurrences = (
        "filter(by_key, (one, n) -> NOT one.key <=> get(by_key, n + 1).key)"
    )
    return let(
        "by_key",
        f"sort_array(transform({keys}, (key, place) -> (key AS key, place AS place)))",
        f"sort_array(transform({last_occurrences}, one -> (one.place AS place, one.key AS key)))",
    )


def member_map(text: str) -> str:
    """Convert an object to a map of raw JSON values, keeping the last value for duplicate keys."""
    positions = last_key_positions(
        f"transform(texts, member -> {member_key('member')})"
    )
    entries = (
        f"transform({positions}, one -> (one.key, {member_value('texts[one.place]')}))"
    )
    return let("texts", split_entries(text), f"map_from_entries({entries})")


def parse_typed(text: str, schema: StructType | MapType) -> str:
    """Parse an object like ``from_json`` without its limits; return null on a schema mismatch."""
    return f"{_parse_value(_trim_whitespace(text), schema)}.value"


def _parse_value(json: str, data_type: DataType) -> str:
    """Return a struct whose ``value`` is ``json`` parsed as ``data_type``, or null on a mismatch."""
    if isinstance(data_type, ArrayType):
        parsed_items = f"transform({split_entries('json')}, item -> {_parse_value('item', data_type.elementType)})"
        array_or_null = "if(forall(items, item -> item IS NOT NULL), struct(items.value AS value), NULL)"
        open_bracket = "["
        parsed = let("items", parsed_items, array_or_null)
    else:
        open_bracket = "{"
        parsed = let("members", member_map("json"), _parse_struct(data_type))
    case_expr = f"""CASE left(coalesce(json, 'null'), 1)
        WHEN '{open_bracket}' THEN {parsed} WHEN 'n' THEN struct(NULL AS value) END"""
    return let("json", json, case_expr)


def _parse_struct(schema: StructType | MapType) -> str:
    string_map = f"transform_values(members, (key, member) -> {_as_text('member')})"
    if isinstance(schema, MapType):
        return f"struct({string_map} AS value)"
    fields, nested_exprs = [], {}
    for field in schema:
        key = sql_string(field.name)
        if isinstance(field.dataType, StringType):
            fields.append(f"{key}, plain[{key}]")
        else:
            name = f"nested{len(nested_exprs)}"
            nested_exprs[name] = _parse_value(f"members[{key}]", field.dataType)
            fields.append(f"{key}, {name}.value")
    struct_expr = let(
        "plain", string_map, f"struct(named_struct({', '.join(fields)}) AS value)"
    )
    for name, nested_expr in nested_exprs.items():
        struct_expr = let(name, nested_expr, f"if({name} IS NULL, NULL, {struct_expr})")
    return struct_expr


def _as_text(json: str) -> str:
    return rf"""CASE left({json}, 1) WHEN '"' THEN {_decode_string(json)} WHEN 'n' THEN NULL
        ELSE regexp_replace({json}, r'({STRING})|\s++', '$1') END"""


def _decode_string(string: str) -> str:
    options = f"map('maxStringLen', '{NO_LIMIT}')"
    return f"from_json('[' || {string} || ']', 'array<string>', {options})[0]"


def _trim_whitespace(text: str) -> str:
    return f"btrim({text}, {sql_string(WHITE_SPACE)})"
