from tests.llm.corpus import create_docs_df
from tillwise.llm.frames import document_key


def test_document_keys_do_not_collide_for_null_ids(spark):
    df = spark.range(1_000_000).selectExpr(
        "bigint(NULL) AS doc_id", "md5(string(id)) AS text"
    )
    assert df.select(document_key()).distinct().count() == 1_000_000


def test_only_duplicate_rows_share_a_key(spark):
    df = create_docs_df(
        spark, [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, None)]
    )
    first, duplicate, *others = (key for (key,) in df.select(document_key()).collect())
    assert first == duplicate and len({first, *others}) == 5
