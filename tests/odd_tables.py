"""Generate small input tables with skewed keys and the edge cases that their schemas allow.

All names, numbers and deliberately malformed lines here are synthetic test data.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwood.datasets import MANIFEST_HEADER, TRIAL_FEATURES
from foldwood.sources.tables import SCHEMAS

HOT_KEY = 7
NAN, INF = math.nan, math.inf

EDGE_CASE_MANIFEST_LINES = [
    "",
    " ",
    MANIFEST_HEADER,
    '1,1,1,"Cut, Of',
    '2,1,1,"Quote"d,male,30,0,0,T,7.5,,K',
    '3,1,1,Bare"quote,male,30,0,0,T,7.5,,K',
    '4,1,1,"""Al"", ""B""",male,30,0,0,"",7.5,"""",K',
    "5,1,1,Short,male,30,0,0,T,7.5,",
    "6,1,1,Long,male,30,0,0,T,7.5,,K,",
    "7,1,2nd,Class,male,30,0,0,T,7.5,,K",
    '8,1,1,Comma,male,30,0,0,T,"12,50",,K',
    "9,1,1,Padded,male, 30,0,0,T,7.5,,K",
    "10,1,1,Endless,male,1e999,0,0,T,7.5,,K",
    "11,1,1,Word,male,NaN,0,0,T,7.5d,,K",
    "12,1,1,Wide,male,30,2147483648,0,T,7.5,,",
    "9223372036854775808,1,1,Wider,male,30,0,0,T,7.5,,K",
    '"+13","0",+03, Spaced ,male,.5,-0,0,T,5.,C1,"K"',
    "14,0,1.0,Point,female,3E+1,0,0,T,1e-1,,Ø",
    "15,2,1,Label,female,30,0,0,T,7.5,,K",
    "16,1,١,Digit,female,30,0,0,T,7.5,,K",
    '17,1,1,Break,female,"30\n",0,0,T,7.5,,K',
    ",1,1,Nameless,female,30,0,0,T,7.5,,K",
    ",,,,,,,,,,,",
    '18,0,3,"' + 'Very ""long"", ' * 2_000 + '",male,30,0,0,T,7.5,,K',
]

EDGE_CASE_TRIAL_LINES = [
    "",
    " ",
    "label,a,b,c,d",
    "l,10,1,10,1",
    "L,10,1,10",
    "L,10,1,10,1,1",
    "L,10,1,10,?",
    "L,+10,1,10,1",
    "L, 10,1,10,1",
    "L,10,1,10,1\n",
    "L;10;1;10;1",
    "L,2147483648,1,10,1",
    "L,2147483647,1,10,1",
    "R,0000000000010,1,20,01",
    "B,10,1,10,1" * 500,
]

EDGE_CASE_SPARSE_LINES = [
    "",
    "   ",
    "# a comment 1:2",
    "  #indented",
    "1",
    "0.0  ",
    "-0 2:1",
    "-1 3:1 90:2",
    "1e0  1:2.5e-1   +3:.5 ",
    "0 2147483647:2",
    "1 2147483648:2",
    "1 0:1 2:1",
    "1 -2:1",
    "1 3:1 2:1",
    "1 2:1 2:1",
    "1 2:",
    "1 2:NaN",
    "1 2:1e999",
    "1 2:1:1",
    "1 2.0:1",
    "1\t2:1",
    "2:1 3:1",
    "1e999 2:1",
    "1 40:0",
]


def write_edge_case_tables(output_dir: Path) -> Path:
    generators = {
        "manifest_lines": _generate_manifest_lines,
        "balance_lines": _generate_balance_lines,
        "sparse_lines": _generate_sparse_lines,
        "passengers": _generate_passengers,
        "passenger_feed": _generate_passenger_feed,
        "balance_trials": _generate_balance_trials,
        "rig_trees": _generate_rig_trees,
        "prediction_log": _generate_prediction_log,
    }
    for table_name, generate in generators.items():
        random = Random(table_name)
        records = generate(random)
        random.shuffle(records)
        pq.write_table(
            to_arrow_table(table_name, records), output_dir / f"{table_name}.parquet"
        )
    return output_dir


def to_arrow_table(table_name: str, records: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in records], schema
    )


def _random_skewed_key(random: Random, n_groups: int) -> int:
    return (
        HOT_KEY
        if random.random() < 1 / 3
        else 100 + int(n_groups * random.random() ** 2)
    )


def _ids(random: Random, n: int) -> list[int]:
    """Return sorted IDs in widely spaced clusters, from negative to beyond double precision."""
    return sorted({random.choice([-5_000, 0, 2**33, 2**62]) + 3 * i for i in range(n)})


def _random_timestamp(random: Random) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(
        hours=random.randrange(96)
    )


def _inject_invalid_values(random: Random, values: tuple) -> tuple:
    """Randomly replace a few values with null. Floats may also become NaN or infinite."""
    invalid_by_type = {float: [None, NAN, INF, -INF]}
    return tuple(
        (
            random.choice(invalid_by_type.get(type(value), [None]))
            if random.random() < 0.015
            else value
        )
        for value in values
    )


def _random_passenger(random: Random) -> tuple:
    """Return the ``survived`` label and seven features of a random passenger."""
    pclass = random.randint(1, 3)
    sex = random.choices(["male", "female", "Male", "male "], [20, 15, 2, 2])[0]
    age = random.choice([float(random.randint(1, 80)), random.uniform(0, 80)])
    fare = random.choice([0.0, -0.0, *[random.lognormvariate(3, 1)] * 12])
    ports = ["K", "V", "", "Ø", "\U0001f6a2", "ｋ", "o'k\\"]
    port = random.choices(ports, [12, 6, 2, 2, 2, 2, 2])[0]
    log_odds = 1.5 - 0.8 * pclass + 1.6 * (sex == "female") - age / 50
    survived = int(random.random() < 1 / (1 + math.exp(-log_odds)))
    return (
        survived,
        pclass,
        sex,
        age,
        random.randint(0, 3),
        random.randint(0, 2),
        fare,
        port,
    )


def _generate_passengers(random: Random) -> list[tuple]:
    records = []
    for index, passenger_id in enumerate(_ids(random, 900)):
        survived, pclass, sex, age, sibsp, parch, fare, port = _inject_invalid_values(
            random, _random_passenger(random)
        )
        route_id = _random_skewed_key(random, 25)
        if index % 150 == 9:
            port = f"only{index}"
        if index % 211 == 5:
            survived = 2
        if route_id == 110:
            survived = 0
        if route_id == 111:
            age, pclass = 0.1, 3
        if route_id == 112:
            fare = None
        name = random.choice([None, " Made, Up "])
        fields = (survived, pclass, name, sex, age, sibsp, parch, "T", fare, None, port)
        records.append((passenger_id, route_id, *fields))
    min_id_record = (
        -(2**40),
        999,
        1,
        None,
        " First ",
        "",
        NAN,
        0,
        0,
        None,
        INF,
        None,
        "K",
    )
    return [min_id_record, *records]


def _generate_passenger_feed(random: Random) -> list[tuple]:
    records = []
    for message_id in _ids(random, 300):
        *features, port = _inject_invalid_values(random, _random_passenger(random)[1:])
        port = "Z" if random.random() < 0.05 else port
        records.append(
            (
                message_id,
                _random_skewed_key(random, 150),
                _random_timestamp(random),
                *features,
                port,
            )
        )
    return records + records[:20] + [records[40]] * 100


def _random_trial(random: Random) -> tuple:
    """Return the label and four features of a random balance trial."""
    features = [random.randint(1, 4) * scale for scale in (10, 1, 10, 1)]
    torque = features[0] * features[1] - features[2] * features[3]
    label = "L" if torque > 0 else "R" if torque < 0 else "B"
    return (random.choice("LBR") if random.random() < 0.1 else label, *features)


def _generate_balance_trials(random: Random) -> list[tuple]:
    records = []
    for index, trial_id in enumerate(_ids(random, 800)):
        label, left_weight, *other_features = _inject_invalid_values(
            random, _random_trial(random)
        )
        rig_id = _random_skewed_key(random, 16)
        if index % 61 == 3:
            label = random.choice(["l", "", "L "])
        if index % 197 == 4:
            left_weight = random.choice([-(2**31), 2**31 - 1])
        if rig_id == 105:
            label = "B"
        records.append(
            (
                trial_id,
                rig_id,
                _random_timestamp(random),
                label,
                left_weight,
                *other_features,
            )
        )
    return [*records, (2**63 - 1, 998, _random_timestamp(random), None, 10, 1, 10, 1)]


def _generate_rig_trees(random: Random) -> list[tuple]:
    def random_class_counts() -> list[dict | None] | None:
        entries = [
            {
                "label": random.choice([*"LLBBRRl", "", None]),
                "n": random.choice([1, 1, 29, 71, 0, -2, None]),
            }
            for _ in range(random.randrange(6))
        ]
        return random.choice([entries] * 6 + [[*entries, None], None])

    def build_subtree(
        rig_id: int, path: str, full_depth: int, chain_depth: int
    ) -> list[tuple]:
        if len(path) >= full_depth and (len(path) >= chain_depth or "F" in path[1:]):
            return [
                (
                    rig_id,
                    path,
                    None,
                    random.choice([None] * 9 + [3]),
                    random_class_counts(),
                )
            ]
        index = random.randrange(4)
        feature = TRIAL_FEATURES[index]
        threshold = random.randint(2, 4) * (1 if index % 2 else 10)
        if path and "F" not in path[1:] and chain_depth and len(path) % 9:
            threshold = 0
        if path and rig_id != HOT_KEY and random.random() < 0.1:
            invalid_splits = [("colour", threshold), (feature, None), (None, None)]
            feature, threshold = random.choice(invalid_splits)
        is_missing = rig_id != HOT_KEY and random.random() < 0.08
        root = (
            []
            if is_missing
            else [(rig_id, path, feature, threshold, random_class_counts())]
        )
        return root + [
            node
            for branch in "TF"
            for node in build_subtree(rig_id, path + branch, full_depth, chain_depth)
        ]

    rig_ids = [*range(100, 113), 500]
    other_nodes = [
        node
        for rig_id in rig_ids
        for node in build_subtree(rig_id, "", (rig_id + 3) % 5, 0)
    ]
    return build_subtree(HOT_KEY, "", 5, 20) + other_nodes


def _generate_prediction_log(random: Random) -> list[tuple]:
    records = []
    for prediction_id in _ids(random, 700):
        model_id = _random_skewed_key(random, 12)
        classes = ["0", "1"] if model_id % 2 else ["L", "B", "R", ""]
        label = classes[0] if model_id == 103 else random.choice(classes)
        prediction = (
            label
            if model_id == 102 or random.random() < 0.6
            else random.choice([*classes, "l"])
        )
        fold = random.randrange(4) if model_id % 3 else None
        fold, label, prediction = _inject_invalid_values(
            random, (fold, label, "R" if model_id == 104 else prediction)
        )
        label = None if model_id == 106 else label
        records.append(
            (
                prediction_id,
                model_id,
                fold,
                _random_timestamp(random),
                label,
                prediction,
            )
        )
    return records + records[:30] + [records[50]] * 300


def _build_line_records(files: list[list[str]]) -> list[tuple]:
    return [
        (2**32 * file_index - 3, line_no, text)
        for file_index, lines in enumerate(files)
        for line_no, text in enumerate(lines, 1)
    ]


def _generate_manifest_lines(random: Random) -> list[tuple]:
    def random_line() -> str:
        survived, pclass, sex, age, sibsp, parch, fare, port = _random_passenger(random)
        passenger_id = random.choice([HOT_KEY, *[2**35 + random.randrange(400)] * 2])
        fields = [passenger_id, survived, pclass, '"Up, Made"', sex, age]
        fields += [sibsp, parch, 5, fare, "", port]
        return ",".join(map(str, fields))

    return _build_line_records(
        [
            [MANIFEST_HEADER, *(random_line() for _ in range(500))],
            [MANIFEST_HEADER, *EDGE_CASE_MANIFEST_LINES],
            [MANIFEST_HEADER],
            [MANIFEST_HEADER, *(random_line() for _ in range(200))],
            [
                MANIFEST_HEADER,
                *(f"{30 + i},1,1,Rare,female,30,0,0,T,7.5,,only{i}" for i in range(8)),
            ],
            [random_line(), random_line()],
            ["", "1,2"],
            ['"a,b', "1,2"],
            [
                'a,"b ""c""",,a',
                "1,2147483648,1.5,",
                "-2,9223372036854775808,x,",
                "1,2,3",
                '"3",1,"",',
            ],
            ["single", "", "4"],
        ]
    )


def _generate_balance_lines(random: Random) -> list[tuple]:
    def random_lines(n: int) -> list[str]:
        return [",".join(map(str, _random_trial(random))) for _ in range(n)]

    return _build_line_records(
        [
            random_lines(40),
            EDGE_CASE_TRIAL_LINES,
            sorted(random_lines(200)),
            [""],
            random_lines(77),
        ]
    )


def _generate_sparse_lines(random: Random) -> list[tuple]:
    def random_line() -> str:
        label = random.randrange(2)
        values = {
            i: random.gauss(0, 10.0 ** (i % 5 - 2))
            for i in random.sample(range(3, 15), 4)
        }
        values |= {
            1: random.gauss(3 * label, 1),
            1_000_000: random.gauss(-label, 0.5) / 1e3,
        }
        return " ".join([str(label), *(f"{i}:{values[i]}" for i in sorted(values))])

    return _build_line_records(
        [
            [random_line() for _ in range(150)],
            EDGE_CASE_SPARSE_LINES,
            [random_line()] * 40,
        ]
    )
