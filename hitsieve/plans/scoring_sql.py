"""DuckDB SQL equivalents of the exact results in :mod:`hitsieve.plans.scoring`."""

from hitsieve.plans.common_sql import LATEST_POSTS, scored

UPSERT_LIVE_SCORES = f"""
    WITH {scored(LATEST_POSTS)}
    SELECT source_id, first_fetched_at, fetched_at, message, mnli_proba FROM scored"""
