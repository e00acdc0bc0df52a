"""Vertex codes are unique and reversible, even when nearly all hashes collide."""

import pytest

from linkloom.operators.codes import IdEncoding
from linkloom.session import CODE_BITS
from linkloom.sources.scratch import create_literal_df
from linkloom.sources.steps import DurableStepStore
from tests.comparison import assert_same_rows
from tests.samples import EDGE_CASE_IDS

IDS = [(asin,) for asin in [*EDGE_CASE_IDS, *map(str, range(200))]]


def make_ids_df(spark, bits: int):
    session = spark.newSession()
    session.conf.set(CODE_BITS, bits)
    return create_literal_df(session, IDS, "asin string")


@pytest.mark.parametrize("bits, clashing", [(63, False), (8, True), (1, True)])
def test_codes_are_unique_and_decode_to_original_ids(spark, bits, clashing):
    ids_df = make_ids_df(spark, bits)
    encoding = IdEncoding.of(ids_df)
    encoded_df = encoding.encode(ids_df.selectExpr("asin", "asin AS code"), "code")
    assert bool(encoding.clashes.rows) == clashing
    assert encoded_df.select("code").distinct().count() == len(IDS)
    assert_same_rows(
        encoding.decode(encoded_df, "code"), [(asin, asin) for (asin,) in IDS]
    )


def test_encoding_skips_join_without_hash_collisions(spark):
    ids_df = make_ids_df(spark, 63)
    assert (
        "Join"
        not in IdEncoding.of(ids_df)
        .encode(ids_df, "asin")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )


def test_resumed_run_preserves_codes_when_code_bits_change(spark, tmp_path):
    def encode_ids(bits: int):
        ids_df = make_ids_df(spark, bits)
        encoding = IdEncoding.of(
            ids_df, DurableStepStore(ids_df.sparkSession, str(tmp_path), {})
        )
        return encoding.encode(ids_df.selectExpr("asin", "asin AS code"), "code")

    assert_same_rows(encode_ids(8), encode_ids(63))
