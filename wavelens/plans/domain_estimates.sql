-- Domain ratio estimates from row-level linearised residuals, per group,
-- category, question and agreement level ('top' = code 5, 'top2' = codes 4-5),
-- each over valid codes 1..5.  Strata are years whose sizes count every
-- respondent; a group may span several strata.
-- Placeholders: {group} (group expression over `k`), {value} (category
-- expression over `r`), {keep} (row filter over `r`).
-- Reads the relation `recoded`.
WITH design AS (
    SELECT year, count(*) AS n_h FROM recoded GROUP BY year
),
kept AS (
    SELECT r.*, {value} AS value FROM recoded r WHERE r.IRN_00030 = 1 AND ({keep})
),
facts AS (
    SELECT (count(*) FILTER (WHERE weight <> 0)) - count(DISTINCT year) FILTER (WHERE weight <> 0) AS df FROM kept
),
multiplier AS (
    SELECT df, CASE WHEN df >= 1 THEN
        1.9599639845400536 + 2.3722712302985607 / d + 2.8224986157396086 / (d * d)
        + 2.555849679507719 / (d * d * d) + 1.5895340533938196 / (d * d * d * d) END AS t
    FROM (SELECT df, CAST(df AS DOUBLE) AS d FROM facts)
),
ind AS (
    SELECT k.year, {group} AS grp, k.value, q.question, lv.level, k.weight,
           CASE WHEN q.code BETWEEN lv.lo AND 5 THEN 1.0 ELSE 0.0 END AS y,
           CASE WHEN q.code BETWEEN 1 AND 5 THEN 1.0 ELSE 0.0 END AS x,
           CASE WHEN k.IRN_07950 BETWEEN 1 AND 5 THEN 1 ELSE 0 END AS jobop_valid
    FROM kept k,
         (VALUES ('top', 5), ('top2', 4)) lv(level, lo),
         LATERAL (VALUES ('jobop', k.IRN_07950), ('eqpay', k.IRN_07930)) q(question, code)
),
ratio AS (
    SELECT grp, value, question, level,
           sum(weight * y) / nullif(sum(weight * x), 0) AS pct,
           nullif(sum(weight * x), 0) AS total_x,
           CAST(sum(x) AS BIGINT) AS n_valid,
           CAST(sum(jobop_valid) AS BIGINT) AS n_jobop
    FROM ind GROUP BY grp, value, question, level
),
resid AS (
    SELECT i.year, i.grp, i.value, i.question, i.level, i.weight * (i.y - r.pct * i.x) / r.total_x AS z
    FROM ind i JOIN ratio r
      ON i.grp = r.grp AND i.value IS NOT DISTINCT FROM r.value AND i.question = r.question AND i.level = r.level
),
stratum_var AS (
    SELECT s.grp, s.value, s.question, s.level,
           d.n_h / (d.n_h - 1.0) * (sum(s.z * s.z) - sum(s.z) * sum(s.z) / d.n_h) AS v
    FROM resid s JOIN design d ON s.year = d.year
    GROUP BY s.grp, s.value, s.question, s.level, s.year, d.n_h
),
var AS (
    SELECT grp, value, question, level, sum(v) AS v FROM stratum_var GROUP BY grp, value, question, level
)
SELECT r.grp, r.value, r.question, r.level, r.n_valid, r.n_jobop, r.pct,
       sqrt(CASE WHEN v.v < 0 THEN 0 ELSE v.v END) AS se, m.df,
       r.pct - m.t * sqrt(CASE WHEN v.v < 0 THEN 0 ELSE v.v END) AS low,
       r.pct + m.t * sqrt(CASE WHEN v.v < 0 THEN 0 ELSE v.v END) AS upp
FROM ratio r
JOIN var v ON r.grp = v.grp AND r.value IS NOT DISTINCT FROM v.value AND r.question = v.question AND r.level = v.level
CROSS JOIN multiplier m
