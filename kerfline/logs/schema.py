"""Mapping from the JSON keys of a log line to output columns."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

# The JSON key of the row array, and its name after parsing.
ROWS_KEY = "RowsData"
ELEMENTS = "_elements"

ENVELOPE = "envelope"
ROW = "row"

# The keys of a cut report, in the order in which machines normally write them.
CUT_ENVELOPE_KEYS = ("MachineID", "CutID", "Program", "EventTime", "LotNo")
CUT_ROW_KEYS = ("ItemNo", "ItemName", "ItemValue", "CompleteRate")


@dataclass(frozen=True)
class Field:
    """Mapping from an envelope or row ``key``, matched exactly, to an output ``column``."""

    scope: str
    key: str
    column: str


def declare_fields(
    envelope: Sequence[str] = (), row: Sequence[str] = (), taken: Iterable[str] = ()
) -> list[Field]:
    """Map each key to a same-named column; row keys also in the envelope get a ``row_`` prefix.

    ``taken`` lists the other columns of the result, whose names are reserved.
    """
    envelope_keys = set(envelope)
    fields = [Field(ENVELOPE, key, key) for key in envelope]
    fields += [
        Field(ROW, key, f"row_{key}" if key in envelope_keys else key) for key in row
    ]
    return disambiguate_columns(fields, [ELEMENTS, *taken])


def cut_fields(*keys: str) -> list[Field]:
    """Return the requested cut report fields, or all nine by default. Parsing skips the others."""
    fields_by_key = {
        field.key: field for field in declare_fields(CUT_ENVELOPE_KEYS, CUT_ROW_KEYS)
    }
    return [fields_by_key[key] for key in keys or fields_by_key]


def disambiguate_columns(
    fields: Iterable[Field], taken: Iterable[str] = ()
) -> list[Field]:
    """Resolve case-insensitive column name collisions by appending ``_2``, ``_3`` and so on."""
    fields = list(fields)
    used = {_fold_case(name) for name in taken}
    reserved = used | {_fold_case(field.column) for field in fields}
    resolved_fields = []
    for field in fields:
        column, suffix = field.column, 1
        while _fold_case(column) in (used if suffix == 1 else used | reserved):
            suffix += 1
            column = f"{field.column}_{suffix}"
        used.add(_fold_case(column))
        resolved_fields.append(Field(field.scope, field.key, column))
    return resolved_fields


def _fold_case(name: str) -> str:
    return name.upper().lower()
