"""DuckDB SQL equivalents of the score log reports in `sweeps`."""

from gradeloom.plans.diagnostics_sql import TRAIN_ROWS

PENDING_MODELS = f"""
WITH topics AS (SELECT DISTINCT embedding, essay_set FROM ({TRAIN_ROWS})),
first_widths AS (SELECT embedding, unnest([10, 25, 50, 100, 200, 300]) AS width FROM topics),
grid(family, embedding, settings) AS (
    SELECT 'LR', embedding, unnest([NULL, essay_set::VARCHAR]) FROM topics
    UNION
    SELECT 'SVM', embedding,
           unnest(['1e-05', '0.0001', '0.001', '0.01', '0.1', '1', '10', '100', '1000', '10000'])
    FROM topics
    UNION
    SELECT 'NN', embedding, width || '_' || unnest([10, 25, 50, 100, 200, 300]) FROM first_widths)
SELECT concat_ws('_', family, embedding, settings) AS model_name, family, embedding
FROM grid WHERE model_name NOT IN (SELECT model_name FROM score_log)
"""

LEADERBOARD = """
WITH best AS (
    SELECT *, string_split(model_name, '_') AS pieces FROM score_log
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY test_error NULLS LAST, train_error NULLS LAST) = 1)
SELECT model_name, if(pieces[1] = 'LR' AND len(pieces) > 2, 'LR_topic', pieces[1]) AS family,
       pieces[2] AS embedding, if(len(pieces) > 2, array_to_string(pieces[3:], '_'), NULL) AS settings,
       train_error, test_error, test_error - train_error AS gap,
       row_number() OVER (PARTITION BY family, embedding ORDER BY test_error NULLS LAST, model_name)::INTEGER
           AS place
FROM best WHERE pieces[1] IN ('LR', 'SVM', 'NN') AND pieces[2] IN ('w2v', 'glove')
"""
