"""Small synthetic test tables covering the edge cases that the schemas allow."""

import random
from datetime import UTC, datetime, timedelta
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tritally.sources.tables import SCHEMAS

LOWEST, HIGHEST = -(2**63), 2**63 - 1

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Deliberately malformed and borderline lines.
EDGE_CASE_EDGE_LINES = [
    *[
        None,
        "",
        " \t ",
        "7",
        "1;2",
        "1\t2",
        "src,dst",
        "# note, more",
        "1,",
        ",1,2",
        "1,2.0",
    ],
    *['"1","2"', "1,2e3", "+-1,2", "1,2\x0b", "\N{ARABIC-INDIC DIGIT ONE},2"],
    *["\N{NO-BREAK SPACE}1,2", "\N{BYTE ORDER MARK}1,2", "1,2\N{LINE SEPARATOR}"],
    *[
        f"{HIGHEST + 1},1",
        f"1,{LOWEST - 1}",
        f"{'9' * 400},1",
        f"x,{'9' * 30}",
        "1 2,3",
    ],
    *[" +001 ,\t2\t", f"{'0' * 400}1,3,extra,", "2,3," + "x" * 5000, "-0,0", "007,7"],
]
EDGE_CASE_ITEM_LINES = [
    *[None, "", " ", "-", "11.0", "1e2", "11 11", "11,11", "ten"],
    *["\N{ZERO WIDTH SPACE}11", "11\N{NEXT LINE}", "\N{FORM FEED}11"],
    *[str(HIGHEST + 1), str(LOWEST - 1), "1" * 3000, str(HIGHEST), str(LOWEST)],
    *["011", "+11", " 11\t", "9", "10", "100000000", "100000001", "-11"],
]


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet; tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        fields = [column.split() for column in schema.split(",")]
        rows = tables.get(name, [])
        columns = {
            column: pa.array([row[index] for row in rows], ARROW_TYPES[data_type])
            for index, (column, data_type) in enumerate(fields)
        }
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def parameters() -> dict[str, list[tuple]]:
    """Return hash coefficients with sparse and negative ``j``, and boundary and invalid settings."""
    rng = random.Random(1)
    randrange = rng.randrange
    return {
        "hash_coefficients": [
            (
                j,
                randrange(1, 8191),
                randrange(8191),
                randrange(1, 8191),
                randrange(8191),
            )
            for j in [*rng.sample(range(-20, 500), 30), HIGHEST, LOWEST]
        ],
        "triangle_settings": [
            *[(1, 1, 1, 0), (2, 2, 32, 0), (3, 3, 2, 0), (4, 3, 2, 0), (5, 5, 4, 1)],
            *[(6, 300, 2, 0), (7, 8192, 1, 0), (8, 4, 33, 0), (9, None, 1, 0)],
            *[(-1, 6, 1, None), (11, -2, 0, 2)],
        ],
        "sketch_settings": [
            (1, 5, 16, LOWEST, HIGHEST, 3, 1),
            (2, 2, 1, -5, 40, 2**31 - 1, 1),
            (3, 32, 2**31 - 1, 0, HIGHEST, 1, -2),
            (4, 4, 8, LOWEST, -1, 0, 1),
            (5, 33, 8, 0, 9, 1, 1),
            (6, 3, 0, 0, 9, 1, 1),
            (7, 3, 8, 9, 0, 1, 1),
            (8, 3, 8, None, 9, None, -2),
            (9, 3, 8, 0, 9, 1, None),
            (10, 3, 8, 0, 9, 1, 404),
            (11, 3, 8, 0, 9, 1, 3),
        ],
    }


def wheel(num_spokes: int) -> list[tuple]:
    """Return the edges of a wheel graph with vertex 0 as its hub."""
    rim = range(1, num_spokes + 1)
    return [(0, vertex) for vertex in rim] + [
        (vertex, vertex % num_spokes + 1) for vertex in rim
    ]


def make_adversarial_graph() -> list[tuple]:
    """Return an edge list with two hubs, overlapping cliques and a long path.

    It also contains extreme IDs, duplicate edges, self-loops and null endpoints.
    """
    rng = random.Random(2)
    vertices = [LOWEST, HIGHEST, -8191, 8191, *range(-10, 60)]
    edges = [(hub, vertex) for hub in (0, HIGHEST) for vertex in vertices]
    edges += [pair for pair in combinations(vertices[:18], 2) if rng.random() < 0.85]
    edges += combinations(vertices[15:22], 2)
    edges += [tuple(rng.sample(vertices, 2)) for _ in range(150)]
    edges += [(vertex, vertex + 1) for vertex in range(1000, 1040)]
    edges += [
        *combinations((1001, 9192, 17383), 2),
        (2000, 2001),
        *combinations(range(30, 34), 2),
    ]
    edges += [(dst, src) for src, dst in rng.sample(edges, 60)] + [(3, 4)] * 200
    edges += [(5000, 5000), (None, 5001), (5002, None), (None, None)]
    rng.shuffle(edges)
    return edges


def hostile() -> dict[str, list[tuple]]:
    """Return all tables with nulls wherever allowed, int64 extremes, duplicates and shuffled rows."""
    rng = random.Random(3)
    edges = make_adversarial_graph()
    vertices = [LOWEST, HIGHEST, None, *range(-10, 70)]
    batch_ids = [LOWEST, -7, 0, 1, 65535, 65536, 2**40, HIGHEST]

    edge_lines = [("a b=%20+\u00fc.txt", f"{src},{dst}") for src, dst in edges]
    edge_lines += [
        (name, line) for name in ("007", "_odd") for line in EDGE_CASE_EDGE_LINES
    ]
    edge_lines += [("bom", "\ufeff1,2"), ("only bad", None), ("", "1,2")]

    items = [
        LOWEST,
        HIGHEST,
        -1,
        -8192,
        None,
        9,
        10,
        8201,
        16392,
        10**8,
        *range(20, 60),
    ]
    items += [11] * 25
    texts = EDGE_CASE_ITEM_LINES + [str(rng.choice(items)) for _ in range(300)]
    stream_lines = [
        (3 * n - 50, rng.choice(batch_ids[1:]), text) for n, text in enumerate(texts)
    ]
    stream_lines += [
        (LOWEST, LOWEST, "no item yet"),
        *rng.sample(stream_lines, 30),
        *[stream_lines[-1]] * 100,
    ]

    midnight = datetime(2025, 3, 9, tzinfo=UTC)
    records = []
    for record_id in range(600):
        received_at = midnight + timedelta(
            days=rng.choice([0, 1, 2, 5]), hours=rng.randrange(24)
        )
        received_at -= timedelta(microseconds=rng.randrange(2))
        delay_us = rng.choice(
            [None, -(10**9), 0, 10**6, 3600 * 10**6, 3600 * 10**6 + 1]
        )
        sent_at = (
            None if delay_us is None else received_at - timedelta(microseconds=delay_us)
        )
        records.append(
            (record_id, rng.choice([1, 1, -2]), rng.choice(items), sent_at, received_at)
        )
    before_epoch = datetime(1969, 12, 31, 22, 30, tzinfo=UTC)
    records += [
        (-1, 3, None, midnight, midnight),
        (-2, HIGHEST, 77, before_epoch, before_epoch),
    ]
    records += [
        (-year, 1, 5, midnight.replace(year=year), midnight) for year in (3, 1500, 9000)
    ]
    records += rng.sample(records, 40)
    for rows in (stream_lines, records):
        rng.shuffle(rows)

    def sample_vertex_pair() -> tuple:
        return rng.choice(vertices), rng.choice(vertices)

    arrivals = [(rng.choice(batch_ids), *sample_vertex_pair()) for _ in range(400)]
    arrivals += [
        (rng.choice(batch_ids), dst, src) for _, src, dst in arrivals[:150]
    ] + [(5, 9, 9)]
    line_items = [(rng.randrange(40), rng.choice(vertices)) for _ in range(160)]
    label_values = [True, False, None]
    return parameters() | {
        "edge_lines": [(n, *line) for n, line in enumerate(edge_lines)],
        "graph_edges": edges,
        "edge_arrivals": arrivals,
        "stream_lines": stream_lines,
        "stream_items": records,
        "link_labels": [
            (n - 20, *sample_vertex_pair(), rng.choice(label_values))
            for n in range(400)
        ]
        + [(1000, 0, HIGHEST, True), (1001, HIGHEST, 0, None)],
        "vertex_labels": [
            (rng.randrange(-10, 70), rng.choice(label_values)) for _ in range(60)
        ],
        "lineitem": line_items + [(99, rng.choice(vertices[:30])) for _ in range(80)],
    }
