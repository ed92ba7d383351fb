-- The analysis table: every respondent column plus the derived categories
-- (written as first-match CASE expressions, highest-priority rule first)
-- and the video-hour midpoints.  Reads the relation `respondents`.
SELECT r.*,
       CASE r.TABLET WHEN 0 THEN 'paper' WHEN 1 THEN 'tablet' ELSE 'NA' END AS mode,
       CASE WHEN r.IRN_34730 IN (1, 2) THEN '<1' WHEN r.IRN_34730 IN (3, 4) THEN '1-4'
            WHEN r.IRN_34730 IN (5, 6, 7) THEN '5+' ELSE 'NA' END AS hrssocmed,
       m.wd AS hrsvideowd,
       m.we AS hrsvideowe,
       CASE WHEN (5 * m.wd + 2 * m.we) / 7 >= 4 THEN '4+'
            WHEN (5 * m.wd + 2 * m.we) / 7 >= 2 THEN '2-4'
            WHEN (5 * m.wd + 2 * m.we) / 7 < 2 THEN '<2' ELSE 'NA' END AS hrsvideo,
       CASE WHEN r.IRN_34700 IN (1, 2) THEN '<1' WHEN r.IRN_34700 IN (3, 4) THEN '1-4'
            WHEN r.IRN_34700 IN (5, 6, 7) THEN '5+' ELSE 'NA' END AS hrsgaming,
       CASE WHEN r.IRN_05925 BETWEEN 1 AND 3 THEN 'No' WHEN r.IRN_05925 BETWEEN 4 AND 6 THEN 'Yes'
            WHEN r.IRN_05920 BETWEEN 1 AND 3 THEN 'No' WHEN r.IRN_05920 BETWEEN 4 AND 5 THEN 'Yes'
            ELSE 'NA' END AS ofthang,
       CASE WHEN r.IRN_00630 = 1 THEN 'No' WHEN r.IRN_00630 BETWEEN 2 AND 6 THEN 'Yes' ELSE 'NA' END AS oftdate,
       CASE r.IRN_00090 WHEN 0 THEN 'Not present' WHEN 1 THEN 'Present' ELSE 'NA' END AS poppres,
       CASE WHEN r.IRN_00320 BETWEEN 1 AND 4 THEN 'Non-college' WHEN r.IRN_00320 BETWEEN 5 AND 6 THEN 'College'
            ELSE 'NA' END AS momeduc,
       CASE WHEN r.IRN_25860 IN (1, 2) THEN 'No' WHEN r.IRN_25860 = 3 THEN 'Yes' ELSE 'NA' END AS talkpar,
       CASE WHEN r.IRN_00380 IN (1, 2) THEN 'No' WHEN r.IRN_00380 IN (3, 4) THEN 'Yes' ELSE 'NA' END AS religimp
FROM respondents r,
     LATERAL (SELECT
        CASE r.IRN_34770 WHEN 1 THEN 0.0 WHEN 2 THEN 0.5 WHEN 3 THEN 1.5 WHEN 4 THEN 3.5
                         WHEN 5 THEN 5.5 WHEN 6 THEN 7.5 WHEN 7 THEN 10.0 END AS wd,
        CASE r.IRN_34780 WHEN 1 THEN 0.0 WHEN 2 THEN 0.5 WHEN 3 THEN 1.5 WHEN 4 THEN 3.5
                         WHEN 5 THEN 5.5 WHEN 6 THEN 7.5 WHEN 7 THEN 10.0 END AS we) m
