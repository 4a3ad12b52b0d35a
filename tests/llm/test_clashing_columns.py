from clickpath.llm.mixing import mix_sources
from clickpath.llm.near_duplicates import without_near_duplicates


def test_columns_named_like_working_columns_are_kept(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x", 5), (2, "a b c d", "y", 6), (3, "q r s t u", "z", 7)], "doc_id long, text string, near_duplicates_row string, row long")
    assert sorted(without_near_duplicates(docs).collect()) == sorted(r for r in docs.collect() if r.doc_id != 2)


def test_a_copy_column_in_any_case_is_replaced(spark):
    docs = spark.createDataFrame([(i, "s", "old") for i in range(20)], "doc_id long, source string, Copy string")
    mixed = mix_sources(docs)
    assert mixed.columns == ["doc_id", "source", "copy"] and {r.copy for r in mixed.collect()} <= set(range(1, 20))
