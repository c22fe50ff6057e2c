-- Share of each first-seen cohort that is active so many days later.
WITH a AS (
  SELECT msisdn, CAST(datetime AS DATE) AS date FROM pings WHERE msisdn IS NOT NULL AND datetime IS NOT NULL
  UNION
  SELECT msisdn, CAST(datetime AS DATE) FROM cashless WHERE msisdn IS NOT NULL AND datetime IS NOT NULL
), f AS (SELECT msisdn, min(date) AS first_date FROM a GROUP BY msisdn),
size AS (SELECT first_date, count(*) AS n FROM f GROUP BY first_date)
SELECT first_date, CAST(date - first_date AS INTEGER) AS days_since, count(*) AS active_msisdns, count(*) / any_value(n) AS share
FROM a JOIN f USING (msisdn) JOIN size USING (first_date) GROUP BY ALL
