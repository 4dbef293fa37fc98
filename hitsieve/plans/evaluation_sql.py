"""DuckDB reference queries for the exact results of :mod:`hitsieve.plans.evaluation`. AUC uses rank sums."""

from hitsieve.plans.common_sql import BOTH_SPLITS, LABEL, scored

_SPLITS = "(VALUES ('train'), ('test')) AS splits(split)"
_AUC_COLUMNS = """
    count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(mean_rank) FILTER (label = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc"""


def _labelled(table: str) -> str:
    return f"""{scored(table)},
        labelled AS (SELECT *, {LABEL} AS label, round(mnli_proba, 6) AS score FROM scored WHERE label IS NOT NULL)"""


def _ranked(partition_cols: str) -> str:
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {partition_cols} ORDER BY score)
            + (count(*) OVER (PARTITION BY {partition_cols}, score) - 1) / 2 AS mean_rank
        FROM labelled)"""


AUC_HARD_PREDICTIONS = f"""
    WITH {_labelled(BOTH_SPLITS)}
    SELECT split,
        count(*) FILTER (label = 1 AND mnli_proba > 0.5) AS true_positives,
        count(*) FILTER (label = 0 AND mnli_proba > 0.5) AS false_positives,
        count(*) FILTER (label = 0 AND mnli_proba <= 0.5) AS true_negatives,
        count(*) FILTER (label = 1 AND mnli_proba <= 0.5) AS false_negatives,
        (true_positives / nullif(true_positives + false_negatives, 0)
            + true_negatives / nullif(true_negatives + false_positives, 0)) / 2 AS auc
    FROM {_SPLITS} LEFT JOIN labelled USING (split) GROUP BY split"""

AUC_OF_SCORES = f"""
    WITH {_labelled(BOTH_SPLITS)}
    SELECT split, {_AUC_COLUMNS} FROM {_SPLITS} LEFT JOIN {_ranked("split")} USING (split) GROUP BY split"""

AUC_BY_TOPIC = f"""
    WITH {_labelled("test_posts")}
    SELECT category, topic, {_AUC_COLUMNS} FROM {_ranked("category, topic")}
    WHERE category IS NOT NULL AND topic IS NOT NULL GROUP BY category, topic"""

THRESHOLD_SWEEP = f"""
    WITH {_labelled("test_posts")}
    SELECT cut::INT AS threshold_percent,
        count(*) FILTER (label = 1) AS true_positives, count(*) FILTER (label = 0) AS false_positives,
        true_positives / (SELECT nullif(count(*), 0) FROM labelled WHERE label = 1) AS true_positive_rate,
        false_positives / (SELECT nullif(count(*), 0) FROM labelled WHERE label = 0) AS false_positive_rate,
        true_positives / nullif(count(label), 0) AS accepted_precision
    FROM range(101) AS every(cut) LEFT JOIN labelled ON mnli_proba > cut / 100 GROUP BY cut"""
