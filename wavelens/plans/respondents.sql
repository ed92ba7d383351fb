-- Harmonised 8th-grade respondents for the sixteen report items, written
-- independently of the DataFrame plan: one row per (path, case_no) of a
-- usable data file, each item the latest whole-number value of its column.
WITH four AS (
    SELECT path,
           string_split(path, '/')[1] AS package,
           string_split(path, '/')[2] AS study,
           string_split(path, '/')[3] AS dataset,
           string_split(path, '/')[4] AS file
    FROM data_files
    WHERE len(string_split(path, '/')) = 4
),
first_study AS (
    SELECT package, min(study) AS study FROM four GROUP BY package
),
manifest AS (
    SELECT f.path, f.study, f.dataset
    FROM four f JOIN first_study s ON f.package = s.package AND f.study = s.study
    WHERE f.file LIKE '%.dta'
),
catalogue AS (
    SELECT study, form, min(year) AS year, min(survey) AS survey FROM waves GROUP BY study, form
),
wanted_items AS (
    SELECT c.seq, w.year, c.study, 'DS' || lpad(CAST(c.form AS VARCHAR), 4, '0') AS dataset, c.varname, c.irn
    FROM codebook c LEFT JOIN catalogue w ON c.study = w.study AND c.form = w.form
    WHERE w.survey = '8th'
      AND c.irn IN ('00030', '00090', '00310', '00320', '07950', '07930', '24770', '34700',
                    '34730', '34770', '34780', '00380', '00630', '05920', '05925', '25860')
),
mapped AS (
    SELECT m.path, i.seq, i.year,
           translate(i.varname, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS varname,
           i.irn
    FROM manifest m JOIN wanted_items i ON m.study = i.study AND m.dataset = i.dataset
),
files AS (
    SELECT path, min(year) AS year FROM mapped GROUP BY path
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY path, varname ORDER BY seq) AS rk FROM mapped
),
firsts AS (
    SELECT path, varname, irn, seq FROM ranked WHERE rk = 1
),
header AS (
    SELECT DISTINCT path, name FROM file_columns
),
weighted AS (
    SELECT f.path, f.year,
           CASE WHEN bool_or(h.name = 'V5') THEN 'V5' ELSE 'ARCHIVE_WT' END AS weight_column
    FROM files f JOIN header h ON h.path = f.path AND h.name IN ('V5', 'ARCHIVE_WT')
    GROUP BY f.path, f.year
),
design_names AS (
    SELECT w.path, d.source, d.target
    FROM weighted w,
         (VALUES ('V3', 'V3'), ('TABLET', 'TABLET'), ('V5', 'weight'), ('ARCHIVE_WT', 'weight')) d(source, target)
    WHERE d.source IN ('V3', 'TABLET') OR d.source = w.weight_column
),
item_candidates AS (
    SELECT f.path, f.varname AS source, 'IRN_' || upper(f.irn) AS target, f.seq,
           row_number() OVER (PARTITION BY f.path, 'IRN_' || upper(f.irn) ORDER BY f.seq) AS rk
    FROM firsts f
    JOIN weighted w ON w.path = f.path
    JOIN header h ON h.path = f.path AND h.name = f.varname
    WHERE f.varname NOT IN ('V3', 'V5', 'ARCHIVE_WT', 'TABLET')
),
renames AS (
    SELECT d.path, d.source, d.target FROM design_names d JOIN header h ON h.path = d.path AND h.name = d.source
    UNION ALL
    SELECT path, source, target FROM item_candidates WHERE rk = 1
),
taken AS (
    SELECT DISTINCT w.path, n.name
    FROM weighted w,
         (VALUES ('V3'), ('V5'), ('ARCHIVE_WT'), ('TABLET')) n(name)
    UNION
    SELECT f.path, f.varname FROM firsts f JOIN weighted w ON w.path = f.path
),
present AS (
    SELECT t.path, t.name FROM taken t JOIN header h ON h.path = t.path AND h.name = t.name
),
cells AS (
    SELECT a.path, a.case_no, a.varname, a.value, a.delivered_at
    FROM answers a JOIN present p ON a.path = p.path AND a.varname = p.name
),
latest_time AS (
    SELECT path, case_no, varname, max(delivered_at) AS delivered_at FROM cells GROUP BY ALL
),
latest AS (
    SELECT c.path, c.case_no, c.varname, max(c.value) AS value
    FROM cells c JOIN latest_time l
      ON c.path = l.path AND c.case_no = l.case_no AND c.varname = l.varname AND c.delivered_at = l.delivered_at
    GROUP BY ALL
),
wide AS (
    SELECT l.path, l.case_no,
           max(l.value) FILTER (WHERE r.target = 'V3') AS v3,
           max(l.value) FILTER (WHERE r.target = 'weight') AS weight,
           max(l.value) FILTER (WHERE r.target = 'TABLET') AS tablet,
           max(l.value) FILTER (WHERE r.target = 'IRN_00030') AS i00030,
           max(l.value) FILTER (WHERE r.target = 'IRN_00090') AS i00090,
           max(l.value) FILTER (WHERE r.target = 'IRN_00310') AS i00310,
           max(l.value) FILTER (WHERE r.target = 'IRN_00320') AS i00320,
           max(l.value) FILTER (WHERE r.target = 'IRN_07950') AS i07950,
           max(l.value) FILTER (WHERE r.target = 'IRN_07930') AS i07930,
           max(l.value) FILTER (WHERE r.target = 'IRN_24770') AS i24770,
           max(l.value) FILTER (WHERE r.target = 'IRN_34700') AS i34700,
           max(l.value) FILTER (WHERE r.target = 'IRN_34730') AS i34730,
           max(l.value) FILTER (WHERE r.target = 'IRN_34770') AS i34770,
           max(l.value) FILTER (WHERE r.target = 'IRN_34780') AS i34780,
           max(l.value) FILTER (WHERE r.target = 'IRN_00380') AS i00380,
           max(l.value) FILTER (WHERE r.target = 'IRN_00630') AS i00630,
           max(l.value) FILTER (WHERE r.target = 'IRN_05920') AS i05920,
           max(l.value) FILTER (WHERE r.target = 'IRN_05925') AS i05925,
           max(l.value) FILTER (WHERE r.target = 'IRN_25860') AS i25860
    FROM latest l LEFT JOIN renames r ON r.path = l.path AND r.source = l.varname
    GROUP BY l.path, l.case_no
)
SELECT wd.path, wd.case_no,
       string_split(wd.path, '/')[2] AS study,
       string_split(wd.path, '/')[3] AS dataset,
       CAST(w.year AS INTEGER) AS year,
       CASE WHEN v3 = floor(v3) THEN CAST(CAST(v3 AS BIGINT) AS VARCHAR) END AS V3,
       weight,
       CASE WHEN tablet = floor(tablet) THEN CAST(tablet AS INTEGER) END AS TABLET,
       CASE WHEN i00030 = floor(i00030) THEN CAST(i00030 AS INTEGER) END AS IRN_00030,
       CASE WHEN i00090 = floor(i00090) THEN CAST(i00090 AS INTEGER) END AS IRN_00090,
       CASE WHEN i00310 = floor(i00310) THEN CAST(i00310 AS INTEGER) END AS IRN_00310,
       CASE WHEN i00320 = floor(i00320) THEN CAST(i00320 AS INTEGER) END AS IRN_00320,
       CASE WHEN i07950 = floor(i07950) THEN CAST(i07950 AS INTEGER) END AS IRN_07950,
       CASE WHEN i07930 = floor(i07930) THEN CAST(i07930 AS INTEGER) END AS IRN_07930,
       CASE WHEN i24770 = floor(i24770) THEN CAST(i24770 AS INTEGER) END AS IRN_24770,
       CASE WHEN i34700 = floor(i34700) THEN CAST(i34700 AS INTEGER) END AS IRN_34700,
       CASE WHEN i34730 = floor(i34730) THEN CAST(i34730 AS INTEGER) END AS IRN_34730,
       CASE WHEN i34770 = floor(i34770) THEN CAST(i34770 AS INTEGER) END AS IRN_34770,
       CASE WHEN i34780 = floor(i34780) THEN CAST(i34780 AS INTEGER) END AS IRN_34780,
       CASE WHEN i00380 = floor(i00380) THEN CAST(i00380 AS INTEGER) END AS IRN_00380,
       CASE WHEN i00630 = floor(i00630) THEN CAST(i00630 AS INTEGER) END AS IRN_00630,
       CASE WHEN i05920 = floor(i05920) THEN CAST(i05920 AS INTEGER) END AS IRN_05920,
       CASE WHEN i05925 = floor(i05925) THEN CAST(i05925 AS INTEGER) END AS IRN_05925,
       CASE WHEN i25860 = floor(i25860) THEN CAST(i25860 AS INTEGER) END AS IRN_25860
FROM wide wd JOIN weighted w ON w.path = wd.path
