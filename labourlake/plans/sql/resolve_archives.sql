WITH links AS (
    SELECT feed_id, folder, url, unnest(names) AS name, generate_subscripts(names, 1) AS position
    FROM (SELECT *, regexp_extract_all(html, 'href="(MICRO_0[1-4][0-9]{4}(_[0-9]+)?\.zip)"', 1) AS names
          FROM listing_pages)
),
dictionaries AS (
    SELECT feed_id,
           min(url || nullif(regexp_extract(html, 'href="(Dicionario_e_input[^"]*\.zip)"', 1), '')) AS address
    FROM listing_pages WHERE folder = 'docs' GROUP BY feed_id
)
SELECT feed_id, name[9:12]::INT AS year, name[8]::INT AS quarter,
       first(name ORDER BY position) AS source_file, first(url || name ORDER BY position) AS url,
       count(DISTINCT name) AS candidates,
       first(name ORDER BY try_cast(name[14:-5] AS HUGEINT) DESC NULLS LAST, position) AS latest_file,
       address AS dictionary_url
FROM links LEFT JOIN dictionaries USING (feed_id)
WHERE name[9:12] = folder
GROUP BY ALL
