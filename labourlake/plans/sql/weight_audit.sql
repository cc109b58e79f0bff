SELECT year, quarter, state, count(*) AS people, count(*) FILTER (w = 0) AS unusable,
       sum(w)::DOUBLE AS population, min(nullif(w, 0))::DOUBLE AS min_weight,
       max(nullif(w, 0))::DOUBLE AS max_weight,
       population ^ 2 / nullif(sum(w::DOUBLE ^ 2), 0) AS effective_size
FROM people
GROUP BY year, quarter, state
