"""Small test datasets and helpers. All data is synthetic, including the malformed lines."""

import math
import random
from datetime import datetime, timedelta, timezone
from itertools import permutations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linkloom.sources.readers import table_path
from linkloom.sources.schemas import TABLES

START = datetime(2024, 3, 4, 22, tzinfo=timezone.utc)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}

# A 3-clique and a 5-clique connected by one bidirectional edge.
TWO_CLIQUES = [
    *permutations("123", 2),
    *permutations("45678", 2),
    ("3", "4"),
    ("4", "3"),
]

# A bidirectional ring of 11 vertices, where every third vertex n also has an edge to 2n mod 11. These
# edges are one-way, so tests can distinguish in-degree from out-degree normalization.
ASYMMETRIC_GRAPH = [
    (str(n), str((n + step) % 11)) for n in range(11) for step in (1, -1)
]
ASYMMETRIC_GRAPH += [(str(n), str(2 * n % 11)) for n in (3, 6, 9)]

# IDs that differ only in case or whitespace, and IDs that sort differently in UTF-8 and UTF-16.
EDGE_CASE_IDS = [
    "",
    " p01",
    "P01",
    "007",
    '"q',
    "a,b",
    "x\ty",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{BLUE BOOK}",
]


def write_rows(path, rows, schema: str) -> str:
    """Write rows as one Parquet file."""
    fields = [field.split(" ", 1) for field in schema.split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return str(path)


def write_text(path, rows) -> str:
    """Write rows as one tab-separated file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text(
        "\n".join("\t".join(map(str, row)) for row in rows), encoding="utf-8"
    )
    return str(path)


def read_text(output_dir) -> list[list[str]]:
    """Read tab-separated rows from a directory's part files, in file order."""
    text = "".join(
        part.read_text(encoding="utf-8")
        for part in sorted(Path(output_dir).glob("part-*"))
    )
    return [line.split("\t") for line in text.split("\n")[:-1]]


def list_step_files(output_dir) -> dict[str, set[str]]:
    """Return the part file names of each checkpointed step. The names change whenever a step is rewritten."""
    return {
        step.name: {part.name for part in step.glob("part-*")}
        for step in Path(output_dir, "resume").glob("[!.]*")
    }


def remove_metadata_files(*directories) -> None:
    """Delete marker and metadata files to simulate an interrupted commit or overwrite."""
    for directory in directories:
        for metadata_file in Path(directory).glob("[_.]*"):
            metadata_file.unlink()


def write_tables(data_dir, rows_by_table: dict) -> str:
    for name, schema in TABLES.items():
        write_rows(table_path(data_dir, name), rows_by_table.get(name, []), schema)
    return str(data_dir)


def generate_hub_graph(
    seed: int, num_vertices: int = 60, num_hubs: int = 3
) -> list[tuple[str, str]]:
    """Generate a graph of small communities plus a few hubs with edges to and from most vertices."""
    rng = random.Random(seed)
    ids = [f"p{i:02}" for i in range(num_vertices)]
    edges = [
        (src, ids[(i // 6 * 6 + rng.randrange(7)) % num_vertices])
        for i, src in enumerate(ids)
        for _ in range(3)
    ]
    for hub in rng.sample(ids, num_hubs):
        edges += [(hub, dst) for dst in ids if rng.random() < 0.7]
        edges += [(src, hub) for src in ids if rng.random() < 0.6]
    return edges


def make_scraped_record(seq, asin, price=1.0, links=(), minutes=0, title="t") -> tuple:
    """Build a row for a scraped product."""
    links = None if links is None else list(links)
    return (
        seq,
        START + timedelta(minutes=minutes),
        asin,
        title,
        "m",
        price,
        4.0,
        3,
        links,
    )


def make_fetched_page(
    fetch_id,
    asin,
    price="$5.00",
    links="",
    minutes=0,
    host="www.shop.example",
    status=200,
) -> tuple:
    """Build a row for a fetched product page."""
    html = (
        f'<span id="btAsinTitle">Page\t{fetch_id}</span>'
        f'<table class="product"><span id="listPriceValue">{price}</span></table>'
        f'<div id="purchaseSimsData">{links}</div>'
    )
    return (
        fetch_id,
        START + timedelta(minutes=minutes),
        f"http://{host}/dp/{asin}",
        status,
        html,
    )


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table with nulls, duplicates, hot keys, and edge-case IDs and numbers."""
    rng = random.Random(seed)
    ids = [f"p{i:02}" for i in range(60)] + EDGE_CASE_IDS
    titles = [
        None,
        "",
        "plain",
        "a,b (c)",
        "tab\there",
        "line\r\nbreak",
        '"quoted"',
        " \N{BLUE BOOK} ",
    ]

    def sample_id():
        return rng.choice([rng.choice(ids)] * 5 + ["p00", "p00", None])

    def sample_attributes():
        return (
            rng.choice(titles),
            rng.choice([None, "", "Big", "Big", "big", "Small"]),
            rng.choice([None, 0.0, 15.0, 12.99, 0.0005, 12345678.5]),
            rng.choice([None, 1.0, 4.5]),
            rng.choice([None, 0, -1, 7, 2**31 - 1]),
        )

    def generate_record(seq):
        links = rng.choice(
            [None, [], *([[sample_id() for _ in range(5)] + [f"new{seq % 9}"]] * 4)]
        )
        return (
            seq,
            START + timedelta(minutes=rng.randrange(0, 4000, 50)),
            sample_id(),
            *sample_attributes(),
            links,
        )

    def generate_feed_line():
        links = (
            "{"
            + ",".join(f"({sample_id() or ''})" for _ in range(rng.randrange(5)))
            + "}"
        )
        price = rng.choice(["1.5", "2", " +.5e1 ", "7.", "", "NaN", "1d", "1,5", "-"])
        rating_count = rng.choice(["3", "3", " -4 ", "", "2147483648", "1.0"])
        line = "\t".join(
            [
                sample_id() or "",
                '"title',
                "maker",
                price,
                rng.choice(["4.5", ""]),
                rating_count,
                links,
            ]
        )
        return rng.choice(
            [line] * 6
            + ["", line[:-2], line + "\textra", line[:8], line.replace("),", "), ")]
        )

    def generate_cluster_line(cluster_no):
        members = (
            "{"
            + ",".join(
                f"({sample_id() or ''}{rng.choice(['', ',', ',t', ',a,(b)'])})"
                for _ in range(4)
            )
            + "}"
        )
        line = f"{cluster_no}\t{rng.choice(['4', '4', '017', '', '+3', ' 2', '2147483648'])}\t{members}"
        return rng.choice(
            [line] * 5 + ["", line[:-1], f"{cluster_no}\t0\t{{}}", "\t1\t{()}\textra"]
        )

    edges = (
        generate_hub_graph(seed)
        + [(sample_id(), sample_id()) for _ in range(50)]
        + [("p01", "p02")] * 20
    )
    edges += [(f"chain{i}", f"chain{i + 1}") for i in range(9)] + [("alone", "alone")]
    weights = [0.0, 1.0, -1.0, 0.5, 2.25, 1024.0] * 6 + [
        None,
        math.nan,
        math.inf,
        -math.inf,
    ]
    flows = {
        (ids[i // 5 * 5 + rng.randrange(2)], col): rng.choice([0.25, 0.5])
        for i, col in enumerate(ids)
    }
    flows.update({(row, col): 0.25 for row in ("p07", "P01", "") for col in ids[::2]})
    flows.update({(row, "p03"): 0.125 for row in ids[:40]})
    records = [generate_record(seq) for seq in rng.sample(range(1000), 120)]
    vectors = [
        [1.0, 2.0, 0.5],
        [1.0, 2.0, 0.5],
        None,
        [],
        [None, -3.0],
        [0, 0, 0, math.nan],
        [0.25, math.inf],
    ]
    urls = [
        "HTTPS://M.Shop.Example:80/dp/a",
        "http://shop.example@ads.test/",
        "http://u:p@shop.example?x",
        "/dp/a",
    ]
    return {
        "fetched_pages": [
            make_fetched_page(i, sample_id(), links="a,,b") for i in range(20)
        ]
        + [
            (100 + i, START, url, 200, None)
            for i, url in enumerate([*urls, "http://notshop.example/dp/a"])
        ],
        "scraped_products": records + records[:1] * 15,
        "crawl_feed": [(3 * i, generate_feed_line()) for i in range(150)],
        "start_urls": list(
            enumerate(
                [
                    "http://x/dp/p05",
                    "http://x/dp/p05",
                    "p11",
                    "http://x/dp/",
                    "x/unseen",
                ]
            )
        ),
        "graph_nodes": [(sample_id(), *sample_attributes()) for _ in range(120)]
        + [("unlinked", *sample_attributes())] * 2,
        "graph_edges": edges,
        "weight_matrix": [
            (sample_id(), sample_id(), rng.choice(weights)) for _ in range(250)
        ]
        + [("p00", "p03", 1.0)] * 12,
        "flow_matrix": [(row, col, val) for (row, col), val in flows.items()],
        "score_vector": [
            (asin, rng.choice([0.0, -0.125, 0.25, 0.25, 0.5]))
            for asin in [*ids[5:], "unseen"]
        ],
        "cluster_lines": [(2 * i, generate_cluster_line(i)) for i in range(60)],
        "embeddings": list(zip(range(9), vectors, [1, 1, 4, 3, 1, 2, None])),
    }


# A ring of sixty 10-cliques, plus a hub with bidirectional edges to two members of each clique.
COMMUNITY_GRAPH = [
    *(
        (f"{n}-{a}", f"{n}-{b}")
        for n in range(60)
        for a in range(10)
        for b in range(10)
        if a != b
    ),
    *((f"{n}-0", f"{(n + 1) % 60}-1") for n in range(60)),
    *(
        edge
        for n in range(60)
        for a in (2, 3)
        for edge in ((f"{n}-{a}", "hub"), ("hub", f"{n}-{a}"))
    ),
]
