"""Conversions between documents and MongoDB Spark connector rows.

The connector maps each column to a document field. Documents have no common schema, so each field
is written as a JSON string column that the connector parses, and is omitted where that column is
null. Ids are strings, or ObjectIds in Extended JSON format: ``{"$oid":"..."}``.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.documents.building import LOG_TIME_FIELD, set_json_log_time
from kerfline.functions.json_editing import without_members
from kerfline.functions.json_pieces import member_map
from kerfline.functions.json_text import is_object, parse_object, build_string_schema

ID = "_id"
REMOVED_AT = "_removed_at"

# A document's own ``_id`` field is renamed to this because MongoDB reserves that name.
ORIGINAL_ID = "_id_as_sent"

WRITE_OPTIONS = {
    "operationType": "replace",
    "convertJson": "any",
    "ignoreNullValues": "true",
}

_TIMESTAMP_IF_DATE = {
    "$cond": [
        {"$eq": [{"$type": f"${LOG_TIME_FIELD}"}, "date"]},
        f"${LOG_TIME_FIELD}",
        None,
    ]
}
_READ_PIPELINE = [
    {"$match": {REMOVED_AT: {"$exists": False}}},
    {"$project": {"document": "$$ROOT", LOG_TIME_FIELD: _TIMESTAMP_IF_DATE}},
]
READ_OPTIONS = {
    "aggregation.pipeline": json.dumps(_READ_PIPELINE),
    "outputExtendedJson": "false",
}
READ_SCHEMA = f"document string, {LOG_TIME_FIELD} timestamp"

_OBJECT_ID_PATTERN = r'\A\{"\$oid":"\p{XDigit}{24}"\}\z'


def with_members(documents: DataFrame) -> DataFrame:
    """Replace ``doc_text`` with ``members``, a map of keys to raw JSON. Fails on non-objects."""
    error = F.raise_error(
        F.concat(F.lit("this document is no JSON object: "), "doc_id")
    )
    members = F.when(is_object("doc_text"), F.expr(member_map("doc_text"))).otherwise(
        error
    )
    return documents.withColumn("members", members).drop("doc_text")


def members_to_columns(parsed_df: DataFrame) -> DataFrame:
    """Flatten ``with_members`` output to ``_id``, one column per distinct key, and ``log_time``."""
    distinct_keys = (
        parsed_df.select(F.explode(F.map_keys("members"))).distinct().collect()
    )
    member_columns = [
        F.col("members")[key].alias(ORIGINAL_ID if key == ID else key)
        for (key,) in sorted(distinct_keys)
        if key != LOG_TIME_FIELD
    ]
    return parsed_df.select(_id_as_json(), *member_columns, LOG_TIME_FIELD)


def build_tombstones(ids: DataFrame) -> DataFrame:
    """Build the tombstone rows that replace deleted documents."""
    return ids.select(_id_as_json(), F.current_timestamp().alias(REMOVED_AT))


def documents(df: DataFrame) -> DataFrame:
    """Convert ``READ_SCHEMA`` rows to ``doc_id``, ``doc_text`` and ``log_time``."""
    documents_df = df.select(
        parse_object("document", build_string_schema([ID]))[ID].alias("doc_id"),
        without_members("document", ID).alias("doc_text"),
        LOG_TIME_FIELD,
    )
    text_with_log_time = F.coalesce(
        set_json_log_time("doc_text", F.col(LOG_TIME_FIELD)), "doc_text"
    )
    return documents_df.withColumn("doc_text", text_with_log_time)


def _id_as_json() -> Column:
    doc_id = F.col("doc_id")
    quoted_id = F.regexp_replace(F.to_json(F.array(doc_id)), r"\A\[|\]\z", "")
    return (
        F.when(doc_id.rlike(_OBJECT_ID_PATTERN), doc_id).otherwise(quoted_id).alias(ID)
    )
