"""Test that comparing two models uses no more Python workers per task than scoring with one."""

from unittest.mock import patch

from hitsieve.plans import refresh, training
from hitsieve.plans.inputs import Inputs
from tests.support import get_physical_plan


def test_models_score_in_separate_passes(spark, tiny_dir, tmp_path):
    inputs = Inputs(spark, tiny_dir)
    model = training.fit_forest(inputs)
    with patch.object(refresh, "write_table", wraps=refresh.write_table) as write_spy:
        scores_df = refresh._score_with_both(model, model, inputs, f"{tmp_path}/scores")
    baseline_df = model.transform(inputs.posts("live")).select("probability")
    udf_nodes, baseline_nodes = (
        get_physical_plan(df).count("ArrowEvalPython")
        for df in (write_spy.call_args.args[0], baseline_df)
    )
    assert 0 < udf_nodes <= baseline_nodes
    assert (
        scores_df.filter("rival_pred = is_relevant_pred").count()
        == inputs.posts("live").count()
    )
