"""DuckDB reference queries for the correlations in `diagnostics`."""

from gradeloom.operators.features import SCALAR_FEATURES

COMPLETE_ROWS = f"""
SELECT essay_id, embedding, essay_set,
       [{", ".join(SCALAR_FEATURES)}]::DOUBLE[] || vectorized::DOUBLE[] AS features
FROM feature_rows WHERE len(list_filter(features, lambda entry: isfinite(entry))) = 311
"""

TRAIN_ROWS = f"""
FROM ({COMPLETE_ROWS}) JOIN feature_labels USING (essay_id) WHERE split = 'train' AND score IS NOT NULL
"""

_FEATURE_NAMES = (
    f"({list(SCALAR_FEATURES)} || list_transform(range(300), lambda i: 'vec_' || i))"
)

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    SELECT essay_id, embedding, generate_subscripts(features, 1) AS place, unnest(features) AS x
    FROM ({COMPLETE_ROWS}))
SELECT embedding, {_FEATURE_NAMES}[a.place] AS feature_a, {_FEATURE_NAMES}[b.place] AS feature_b,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS pearson
FROM cells a JOIN cells b USING (essay_id, embedding)
WHERE a.place < b.place GROUP BY embedding, a.place, b.place
"""

FEATURE_SCORE_CORRELATIONS = f"""
SELECT embedding, essay_set, variable, count(*) AS n,
       if(min(x) < max(x) AND min(score) < max(score), corr(x, score), NULL) AS pearson
FROM (SELECT embedding, essay_set, score, unnest({_FEATURE_NAMES}) AS variable, unnest(features) AS x
      FROM ({TRAIN_ROWS}))
WHERE variable <> 'essay_set' GROUP BY ALL
"""
