WITH tried AS (
    SELECT feed_id, year, quarter, digits, unnest([-2, -1, 0, 1, 2]) AS shift FROM lines WHERE excess = 0
),
shifted_fields AS (
    SELECT feed_id, year, quarter, shift, variable,
           substr(digits, 2 * (start_pos + shift) - 1, 2 * width) AS field
    FROM tried JOIN record_layouts USING (year, quarter) JOIN variables USING (variable)
    WHERE kind = 'coded' AND start_pos + shift >= 1 AND 2 * (start_pos + shift + width - 1) <= strlen(digits)
),
hits AS (
    SELECT feed_id, year, quarter, shift, count(*) AS found
    FROM (SELECT *, CASE WHEN regexp_full_match(field, '(20)*(3[0-9])+(20)*')
                         THEN try_cast(decode(unhex(field)) AS INT) END AS code FROM shifted_fields)
    JOIN codebook USING (variable, code)
    GROUP BY ALL
)
SELECT feed_id, year, quarter, line_count, coalesce(max(found) FILTER (shift = 0), 0) AS hits_unshifted,
       first(shift ORDER BY found DESC NULLS LAST, abs(shift), shift) AS best_shift,
       coalesce(max(found), 0) AS hits_best, best_shift != 0 AS shifted
FROM (SELECT feed_id, year, quarter, shift, count(*) AS line_count FROM tried GROUP BY ALL)
LEFT JOIN hits USING (feed_id, year, quarter, shift)
GROUP BY feed_id, year, quarter, line_count
