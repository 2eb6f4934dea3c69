"""Synthetic plant data consisting mostly of edge cases, including deliberately malformed records.

Values have low cardinality, so duplicate keys, timestamps and entire rows are common.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone

_MIDNIGHT = datetime(2025, 3, 10, tzinfo=timezone.utc)

_MACHINES = ["M1"] * 6 + ["M2", "M2", "M3", "m1", " M1", "", "기계", None, 7]
_CUTS = ["c1"] * 5 + ["c2", "c2", "c3", "c4", "c5", "C1", "", "\U0001f600", "￮", None]
_PROGRAMS = ["P1"] * 4 + ["P2", "P2", "p1", "", None]
_ITEMS = [
    "FeedRate",
    "SpindleSpeed",
    "SpindleLoad",
    "CoolantTemp",
    "Vibration",
    "Mode",
    "",
    None,
]
_STATES = ["RUN"] * 4 + ["ALARM"] * 3 + ["IDLE", "run", "", None]
_EDGE_CASE_NUMBERS = [
    *[
        "20",
        "20.0",
        "20.5",
        "21.",
        " 30 ",
        "+21",
        "021",
        "-0",
        ".5",
        "1e2",
        "100",
        "2147483648",
    ],
    *[
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "35%",
        "12,5",
        "0x20",
        "25d",
        "30\n",
        "\t30",
        "٣٠",
    ],
    *[None, 25, 20.5, True, -9999],
]
_EDGE_CASE_TIMESTAMPS = [
    *[
        "1900-01-01 00:00:00",
        "2999-12-31 23:59:59",
        "1969-12-31 23:59:59",
        "2024-02-29 00:00:00",
    ],
    *[
        "1899-12-31 23:59:59",
        "2025-02-29 00:00:00",
        "2025-03-10 24:00:00",
        "2025-03-10 00:00:60",
    ],
    *[
        "2025-03-10T00:00:00",
        "2025-03-10 00:00",
        " 2025-03-10 00:00:00",
        "2025-03-10 00:00:00\n",
    ],
    *["", None, 20250310],
]
_NOTES = [
    *[
        "",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        "\\N",
        "NULL",
        "tab\t",
        "two\nlines",
    ],
    *[
        "cr\r",
        "\r\n",
        '"RowsData":[{',
        "},{",
        "}]",
        '":"',
        "점검 \U0001f600",
        "\x01",
        "#",
        None,
    ],
    {"deep": [1, {"Code": None}], "ok": True},
    [],
]
_DURATIONS = [
    "0",
    "0",
    "00",
    "7",
    "60",
    "999999999",
    "1000000000",
    "-1",
    " 5",
    "5\n",
    None,
]
_INVALID_JSON_OBJECTS = [
    "",
    " ",
    " \t",
    "x",
    "null",
    "42",
    '"ok"',
    "[]",
    "[{}]",
    "{}{}",
    "{},{}",
    "{'a':1}",
]
_INVALID_ROW_ARRAYS = ['"[{}]"', '""', "{}", "7", "[null]", "[{},1]", "[[]]"]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    draw = random.Random(seed)
    reports = [_maybe_corrupt(draw, _random_report(draw)) for _ in range(260)]
    statuses = [_maybe_corrupt(draw, _random_status(draw)) for _ in range(400)]
    return {
        "cutparam_lines": _random_log_rows(draw, reports),
        "shipper_lines": _random_log_rows(
            draw, [_maybe_corrupt(draw, _random_general_line(draw)) for _ in range(120)]
        ),
        "machine_messages": _random_message_rows(draw, reports, statuses),
        "offset_commits": [
            (
                commit_id,
                draw.choice(["store", "console", "archive"]),
                draw.choice(["machine-status"] * 4 + ["cut-log", "retired"]),
                draw.choice([0, 1, 1, 3]),
                draw.randrange(400),
                _random_datetime_near_midnight(draw, 3),
            )
            for commit_id in draw.sample(range(100), 40)
        ],
        "stored_documents": [
            (
                f'{draw.choice("dD,é")}"{n}',
                text,
                draw.choice([None, _random_datetime_near_midnight(draw, 3)]),
            )
            for n, text in enumerate(draw.choices(statuses[:80], k=150))
        ],
        "call_records": [
            (record_id, _random_cells(draw))
            for record_id in draw.sample(range(900), 300)
        ],
        "cut_inspections": [
            (
                n,
                draw.choice(_CUTS),
                _MIDNIGHT + timedelta(n % 4),
                draw.choice([0, 1, 2, None]),
            )
            for n in range(16)
        ],
        "machines": [
            ("M1", "a/b=c", "X"),
            ("M2", None, "X"),
            ("", "", None),
            ("M9", "Idle", "Y"),
        ],
        "item_limits": [
            (
                limit_id,
                draw.choice(["P1", "P2"]),
                draw.choice(_ITEMS[:4]),
                _random_datetime_near_midnight(draw, 4),
                draw.choice([20.0, 45.0, 70.0, None, float("nan")]),
                draw.choice([20.0, 55.0, None, float("nan")]),
            )
            for limit_id in draw.sample(range(100), 40)
        ],
    }


def _random_datetime_near_midnight(draw: random.Random, max_steps: int) -> datetime:
    return _MIDNIGHT + timedelta(seconds=150 * draw.randint(-max_steps, max_steps))


def _random_timestamp_string(draw: random.Random):
    if draw.random() < 0.15:
        return draw.choice(_EDGE_CASE_TIMESTAMPS)
    timestamp = _random_datetime_near_midnight(draw, 30) + timedelta(
        seconds=draw.choice([0, 0, 1])
    )
    return f"{timestamp:%Y-%m-%d %H:%M:%S}"


def _random_numeric_string(draw: random.Random):
    return (
        draw.choice(_EDGE_CASE_NUMBERS)
        if draw.random() < 0.3
        else f"{draw.gauss(50, 9):.1f}"
    )


def _random_json_object(
    draw: random.Random, spelled: dict[str, str] | None = None, **field_specs
) -> str:
    """Generate a JSON object that may have missing, duplicate or reordered keys and extra spaces."""
    members = list((spelled or {}).items())
    for key, spec in field_specs.items():
        for _ in range(draw.choice([0] + [1] * 12 + [2])):
            value = spec(draw) if callable(spec) else draw.choice(spec)
            members.insert(
                0, (key, json.dumps(value, ensure_ascii=draw.random() < 0.5))
            )
    draw.choice([list.reverse, draw.shuffle, len, len])(members)
    comma, colon = draw.choice([(",", ":")] * 4 + [(" , ", " : ")])
    return (
        "{"
        + comma.join(f"{json.dumps(key)}{colon}{value}" for key, value in members)
        + "}"
    )


def _random_json_with_rows(draw: random.Random, element_specs: dict, **envelope) -> str:
    elements = [
        _random_json_object(draw, **element_specs) for _ in range(draw.randrange(5))
    ]
    array = f"[{','.join(elements + ['{}'] * (draw.random() < 0.1))}]"
    rows_field = {
        "RowsData": draw.choice([array] * 50 + _INVALID_ROW_ARRAYS + ["null"] * 2)
    }
    line = _random_json_object(
        draw, rows_field if draw.random() < 0.95 else {}, **envelope
    )
    if draw.random() < 0.05:
        return f'{{"RowsData":{draw.choice(_INVALID_ROW_ARRAYS)},{line[1:]}'
    return _random_json_object(draw, rows_field) if draw.random() < 0.05 else line


def _random_report(draw: random.Random) -> str:
    element_specs = {
        "ItemNo": ["1", "2", "3", "01", "", 4, None],
        "ItemName": _ITEMS,
        "ItemValue": _random_numeric_string,
        "CompleteRate": _random_numeric_string,
        "Note": _NOTES,
        "kW.avg": ["1"],
    }
    envelope = {
        "MachineID": _MACHINES,
        "CutID": _CUTS,
        "Program": _PROGRAMS,
        "EventTime": _random_timestamp_string,
    }
    return _random_json_with_rows(
        draw,
        element_specs,
        **envelope,
        Note=_NOTES,
        **{"Tool `No`": [None], "dt": ["x"]},
    )


def _random_general_line(draw: random.Random) -> str:
    element_specs = {
        "Code": _NOTES,
        "Level": _random_numeric_string,
        "Kind": _NOTES,
        "code": _NOTES,
        "": ["empty key"],
    }
    envelope = {
        "MachineID": _MACHINES,
        "machineid": _MACHINES,
        "Kind": _NOTES,
        "교대": _NOTES,
    }
    return _random_json_with_rows(draw, element_specs, **envelope)


def _random_status(draw: random.Random) -> str:
    return _random_json_object(
        draw,
        MsgID=[*map(str, range(60)), "", None],
        MachineID=_MACHINES,
        EventTime=_random_timestamp_string,
        State=_STATES,
        Load=lambda draw: draw.choice(
            [round(draw.uniform(0, 99), 1)] * 9 + ["12", "x", None]
        ),
        Temp=lambda draw: draw.choice(
            [round(draw.uniform(20, 70), 1)] * 9 + [" 30 ", "", None]
        ),
        CutID=_CUTS,
        Alarm=[
            {"Code": "E1"},
            {"Code": 2},
            {},
            '{"Code":"quoted"}',
            [{"Code": "listed"}],
            None,
        ],
        Note=_NOTES,
        **{"Note.ok": [False, 1]},
        **({"log_time": _NOTES} if draw.random() < 0.2 else {}),
    )


def _maybe_corrupt(draw: random.Random, text: str) -> str:
    truncated = text[: draw.randrange(len(text))]
    malformed = [
        truncated,
        text + text,
        f"{text}]}}",
        text[:-1] + ",}",
        draw.choice(_INVALID_JSON_OBJECTS),
    ]
    return draw.choice([text] * 30 + [f" {text}\t", "{}"] + malformed)


def _random_log_rows(draw: random.Random, lines: list[str]) -> list[tuple]:
    lines = lines + draw.choices(lines, k=len(lines) // 5)
    return [
        (
            line_id,
            date(2025, 3, draw.choice([5, 7, 8, 11, 12])),
            draw.choice("aaBé") + ".log",
            text,
        )
        for line_id, text in zip(draw.sample(range(-(2**40), 2**40), len(lines)), lines)
    ]


def _random_message_rows(
    draw: random.Random, reports: list[str], statuses: list[str]
) -> list[tuple]:
    payloads_by_topic = {
        "machine-status": statuses,
        "cut-log": reports[:120],
        "line-test": _INVALID_JSON_OBJECTS * 4,
    }
    rows = []
    for topic, payloads in payloads_by_topic.items():
        payloads = payloads + draw.choices(payloads, k=len(payloads) // 8)
        for position, text in zip(draw.sample(range(1_200), len(payloads)), payloads):
            value = text.encode()
            value = draw.choice(
                [value] * 40 + [None, b"", value + b"\xe2\x82", b'{"a":"\xb0"}']
            )
            key = draw.choice([b"M1", b"M1", b"M2", b"", b"\xff", None])
            rows.append(
                (
                    key,
                    value,
                    topic,
                    position % 3,
                    position // 3,
                    _random_datetime_near_midnight(draw, 30),
                    0,
                )
            )
    rows += draw.choices(rows, k=len(rows) // 5)
    draw.shuffle(rows)
    return rows


def _random_cells(draw: random.Random) -> list[str | None] | None:
    call_ids = [*map(str, range(80)), " 1", "", None]
    cells = [
        draw.choice(call_ids),
        draw.choice(call_ids + ["0"] * 5 + ["missing"] * 2),
        str(_random_timestamp_string(draw)),
        draw.choice(_DURATIONS),
        draw.choice(["21", "21", "", None]),
        draw.choice(["101", "101", None]),
    ]
    duplicate_cells = ["1", "0", "2025-03-10 00:00:00", "5", None, "101"]
    return draw.choice(
        [cells] * 20 + [duplicate_cells, cells[:5], [*cells, "extra"], [], None]
    )
