-- One tidy trend report computed from row-level linearised residuals.
-- Placeholders: {variable} (report label), {value} (category expression over
-- `r` and the level label `lv.label`), {keep} (category filter over `r`),
-- {levels} (VALUES rows of level label and lowest agreeing code).
-- Reads the relation `recoded`.
WITH design AS (
    SELECT year, count(*) AS n_h FROM recoded GROUP BY year
),
kept AS (
    SELECT r.* FROM recoded r WHERE r.IRN_00030 = 1 AND ({keep})
),
facts AS (
    SELECT (count(*) FILTER (WHERE weight <> 0)) - count(DISTINCT year) FILTER (WHERE weight <> 0) AS df FROM kept
),
multiplier AS (
    SELECT CASE WHEN df >= 1 THEN
        1.9599639845400536 + 2.3722712302985607 / df + 2.8224986157396086 / (df * df)
        + 2.555849679507719 / (df * df * df) + 1.5895340533938196 / (df * df * df * df) END AS t
    FROM (SELECT CAST(df AS DOUBLE) AS df FROM facts)
),
ind AS (
    SELECT r.year, {value} AS value, q.question, r.weight,
           CASE WHEN q.code BETWEEN lv.lo AND 5 THEN 1.0 ELSE 0.0 END AS y,
           CASE WHEN q.code BETWEEN 1 AND 5 THEN 1.0 ELSE 0.0 END AS x
    FROM kept r,
         (VALUES {levels}) lv(label, lo),
         LATERAL (VALUES ('jobop', r.IRN_07950), ('eqpay', r.IRN_07930)) q(question, code)
),
counts AS (
    SELECT year, value, count(*) FILTER (WHERE question = 'jobop' AND x = 1) AS N FROM ind GROUP BY year, value
),
ratio AS (
    SELECT year, value, question, sum(weight * y) / nullif(sum(weight * x), 0) AS pct,
           nullif(sum(weight * x), 0) AS total_x
    FROM ind GROUP BY year, value, question
),
resid AS (
    SELECT i.year, i.value, i.question, i.weight * (i.y - r.pct * i.x) / r.total_x AS z
    FROM ind i JOIN ratio r ON i.year = r.year AND i.value = r.value AND i.question = r.question
),
var AS (
    SELECT s.year, s.value, s.question,
           d.n_h / (d.n_h - 1.0) * (sum(s.z * s.z) - sum(s.z) * sum(s.z) / d.n_h) AS v
    FROM resid s JOIN design d ON s.year = d.year
    GROUP BY s.year, s.value, s.question, d.n_h
)
SELECT r.year, '{variable}' AS variable, r.value, r.question, c.N,
       r.pct - m.t * sqrt(CASE WHEN v.v < 0 THEN 0 ELSE v.v END) AS low,
       r.pct,
       r.pct + m.t * sqrt(CASE WHEN v.v < 0 THEN 0 ELSE v.v END) AS upp
FROM ratio r
JOIN var v ON r.year = v.year AND r.value = v.value AND r.question = v.question
JOIN counts c ON r.year = c.year AND r.value = c.value
CROSS JOIN multiplier m
