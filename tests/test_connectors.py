"""Tests of the options and data passed to Spark's Kafka and MongoDB connectors, using fakes.

The addresses and password are dummy values.
"""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from kerfline.documents.maintenance import deduplicate_documents
from kerfline.sinks.collections import open_collection
from kerfline.sources.broker import KafkaSource, open_source
from kerfline.sources.offset_ranges import OffsetRange
from kerfline.sources.tables import DOCUMENT_SCHEMA
from kerfline.streaming.runner import Job
from kerfline.streaming.storing import store_documents
from tests.builders import make_df, timestamp_at
from tests.comparison import column, records

MONGODB_URI = "mongodb://user:made-up@db.example/plant"


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory) -> Path:
    """Register fake Kafka and MongoDB data sources and return the document store's directory.

    The Kafka source emits a single message containing its options. The MongoDB sink writes one
    file per document. Like the real connector with these options, it parses each string as JSON
    and omits null columns.
    """
    store_dir = tmp_path_factory.mktemp("store")

    class FakeKafkaReader(DataSourceReader):
        def __init__(self, options) -> None:
            value = json.dumps(dict(options)).encode()
            self.records = [
                (None, value, options.get("subscribe"), 3, 0, datetime(2025, 3, 4), 0)
            ]

        def read(self, partition):
            return iter(self.records)

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options) -> None:
            self.records = FakeKafkaReader(options).records

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(self.records[start["next"] :]), {"next": 1}

    class FakeMongoWriter(DataSourceWriter):
        def __init__(self, options) -> None:
            self.options = dict(options)

        def write(self, rows):
            collection_dir = store_dir / self.options["collection"]
            collection_dir.mkdir(exist_ok=True)
            for row in rows:
                document = {
                    key: (
                        {"$date": value.timestamp()}
                        if isinstance(value, datetime)
                        else json.loads(value)
                    )
                    for key, value in row.asDict().items()
                    if value is not None
                }
                record = {"options": self.options, "document": document}
                (collection_dir / row["_id"].encode().hex()).write_text(
                    json.dumps(record)
                )
            return WriterCommitMessage()

    class FakeMongoReader(DataSourceReader):
        def __init__(self, options) -> None:
            self.folder = store_dir / options["collection"]
            (self.hidden,) = json.loads(options["aggregation.pipeline"])[0]["$match"]

        def read(self, partition):
            for file in self.folder.iterdir():
                document = json.loads(file.read_text())["document"]
                log_time = document.get("log_time")
                if self.hidden not in document:
                    yield json.dumps(document), log_time and datetime.fromtimestamp(
                        log_time["$date"]
                    )

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka-stand-in"

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return FakeKafkaReader(self.options)

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

    class FakeMongoDataSource(DataSource):
        @classmethod
        def name(cls):
            return "mongodb"

        def writer(self, schema, overwrite):
            return FakeMongoWriter(self.options)

        def reader(self, schema):
            return FakeMongoReader(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    spark.dataSource.register(FakeMongoDataSource)
    return store_dir


def test_streams_documents_from_kafka_to_mongodb(spark, saved, tmp_path):
    source = open_source(spark, "kafka://one.example:9092", {"failOnDataLoss": "false"})
    source = replace(source, connector="kafka-stand-in")
    collection = open_collection(spark, MONGODB_URI, "statuses")
    store_documents(source, collection, Job(str(tmp_path), bounded=True))

    (record,) = (
        json.loads(file.read_text()) for file in (saved / "statuses").iterdir()
    )
    write_options = record["options"]
    document = record["document"]
    assert (write_options["connection.uri"], write_options["collection"]) == (
        MONGODB_URI,
        "statuses",
    )
    assert (document["_id"], write_options["operationtype"]) == (
        "machine-status:3:0",
        "replace",
    )
    assert (write_options["convertjson"], write_options["ignorenullvalues"]) == (
        "any",
        "true",
    )
    assert list(document["log_time"]) == ["$date"]
    assert document["kafka.bootstrap.servers"] == "one.example:9092"
    assert (document["startingoffsets"], document["failondataloss"]) == (
        "earliest",
        "false",
    )
    assert "made-up" not in repr(collection)


def test_mongodb_round_trip_preserves_document_fields(spark, saved, tmp_path):
    external_document = {"a": None, "A": "1", "b.c": {"d": [2**63 - 1, 1.5, True]}}
    object_id = '{"$oid":"0123456789abcdef01234567"}'
    rows = [
        (object_id, json.dumps(external_document), None),
        ('quoted "id"', '{"_id":7}', timestamp_at(0)),
    ]
    collection = open_collection(spark, MONGODB_URI, "mixed")
    collection.upsert(
        make_df(
            spark,
            DOCUMENT_SCHEMA,
            [*rows, ("~copy", json.dumps(external_document), None)],
        )
    )
    stored = [
        json.loads(file.read_text())["document"] for file in (saved / "mixed").iterdir()
    ]
    assert {"_id": json.loads(object_id), **external_document} in stored

    deduplicate_documents(collection.read(), collection, str(tmp_path / "removed"))
    assert {
        row["doc_id"]: json.loads(row["doc_text"]) for row in records(collection.read())
    } == {
        object_id: external_document,
        'quoted "id"': {"_id_as_sent": 7, "log_time": "2025-03-04T12:00:00.000Z"},
    }


def test_offset_range_assigns_all_candidate_partitions(spark, saved, monkeypatch):
    monkeypatch.setattr(
        KafkaSource, "partitions", lambda *_: [("t", 0), ("t", 1), ("t", 2)]
    )
    source = KafkaSource(spark, "one.example:9092", connector="kafka-stand-in")
    offsets = OffsetRange(
        start={("t", 0): 5, ("t", 2): 9}, end={("t", 0): 9, ("t", 2): 4}
    )
    (read_options,) = map(json.loads, column(source.read(["t"], offsets), "msg_value"))
    assert json.loads(read_options["assign"]) == {"t": [0, 1]}
    assert json.loads(read_options["startingoffsets"]) == {"t": {"0": 5, "1": -2}}
    assert json.loads(read_options["endingoffsets"]) == {"t": {"0": 9, "1": -1}}
