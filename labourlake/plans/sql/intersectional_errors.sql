SELECT model, sex, race, count(*) AS workers, count(*) < 30 AS unstable,
       sum(if(informal > predicted, w, 0))::DOUBLE AS missed_population,
       sum(if(informal < predicted, w, 0))::DOUBLE AS false_alarm_population,
       missed_population / nullif(sum(w * informal), 0) AS miss_rate,
       false_alarm_population / nullif(sum(w * (1 - informal)), 0) AS false_alarm_rate
FROM scored
GROUP BY model, sex, race
