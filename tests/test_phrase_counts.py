"""Test that phrase suggestion scales its task count with the input text size."""

from hitsieve.plans import keywords
from tests.support import assert_same_rows, get_physical_plan, read_rows


def test_task_count_scales_with_text_size_without_changing_suggestions(
    spark, tiny_dir, monkeypatch
):
    expected = keywords.suggest_query_words(spark, tiny_dir).toArrow()
    task_counts = []
    materialize = keywords.materialize

    def materialize_spy(df, purpose):
        materialized_df = materialize(df, purpose)
        task_counts.append(len(materialized_df.inputFiles()))
        return materialized_df

    target_tasks = spark.sparkContext.defaultParallelism + 10
    text_bytes = sum(
        len((row["message"] or "").encode())
        for row in read_rows(tiny_dir, "live_posts")
    )
    monkeypatch.setattr(keywords, "materialize", materialize_spy)
    monkeypatch.setattr(keywords, "TEXT_BYTES_PER_TASK", text_bytes // target_tasks)
    suggestions_df = keywords.suggest_query_words(spark, tiny_dir)
    assert min(
        task_counts
    ) >= target_tasks and "TakeOrderedAndProject" in get_physical_plan(suggestions_df)
    assert_same_rows(suggestions_df, expected)
