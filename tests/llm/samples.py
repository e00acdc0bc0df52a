"""Small test corpora. All texts, insults and chat turns in these tests are synthetic."""

import random

import regex

from linkloom.sources.scratch import create_literal_df

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka lo mi nu pe ra si to vu we xa yo zé ño".split()
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "row document node label score words count position removed learn first is_first rank block".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(random.Random(seed), num_words))


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``original`` with ``num_edits`` random word insertions, deletions or substitutions."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        edited[index : index + num_deleted] = words(rng, num_inserted)
    return edited


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t \r\n"),
    (4, "?!… —"),
    (5, "one"),
    (None, "This text has no id at all."),
    (6, "This row comes twice, word for word."),
    (6, "This row comes twice, word for word."),
    (6, "Another text under an id that is taken"),
    (
        7,
        "NUL\x00 and\x1c\x85\xa0\u2003 漢字かな \N{BLUE BOOK} e\u0301 <s> <|endoftext|> ▁x  it's 12,5\n\n",
    ),
    (8, generate_text(8, 60_000)),
]


def make_documents_df(spark, rows):
    """Create a documents DataFrame with extra columns to test for column name collisions."""
    return create_literal_df(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def edit_distance(source, target) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def get_component_min_ids(nodes, edges) -> dict:
    min_ids = {node: node for node in nodes}
    while active_edges := [(a, b) for a, b in edges if min_ids[a] != min_ids[b]]:
        for a, b in active_edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids


def plan_uses_python(df) -> bool:
    return bool(
        regex.search(
            "Python|Pandas|Arrow|ExistingRDD",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
