"""DuckDB SQL equivalents of the `training_sets` queries."""

from gradeloom.operators.features import SCALAR_FEATURES
from gradeloom.plans.embeddings_sql import SUMMED_ESSAY_VECTORS
from gradeloom.plans.labels_sql import LABELLED_ESSAYS
from gradeloom.plans.language_sql import CORRECTED_ESSAYS

TRAINING_SETS = f"""
SELECT essay_id, split, [{", ".join(SCALAR_FEATURES)}]::DOUBLE[] || vectorized AS features, score, pct_rank,
       rank_group
FROM ({CORRECTED_ESSAYS})
JOIN ({SUMMED_ESSAY_VECTORS}) USING (essay_id, essay_set)
JOIN ({LABELLED_ESSAYS}) labelled USING (essay_id, essay_set)
WHERE labelled.essay IS NOT NULL
"""

FEATURE_LABEL_ALIGNMENT = """
SELECT essay_id, essay_id IN (SELECT essay_id FROM feature_rows WHERE embedding = 'w2v') AS has_w2v,
       essay_id IN (SELECT essay_id FROM feature_rows WHERE embedding = 'glove') AS has_glove, split, score,
       CASE WHEN essay_id NOT IN (SELECT essay_id FROM feature_rows) THEN 'no_features'
            WHEN essay_id NOT IN (SELECT essay_id FROM feature_labels) THEN 'no_label'
            WHEN score IS NULL THEN 'no_score'
            ELSE 'paired' END AS status
FROM (SELECT essay_id FROM feature_rows UNION SELECT essay_id FROM feature_labels)
LEFT JOIN feature_labels USING (essay_id)
"""
