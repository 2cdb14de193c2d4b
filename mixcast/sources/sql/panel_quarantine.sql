-- Landed rows (repeats once) with one row per broken rule.
WITH rows AS (
  SELECT DISTINCT * FROM geo_weeks
), parsed AS (
  SELECT r.*,
    CASE
      WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(date, '\d{4}/\d{2}/\d{2}') THEN CAST(try_strptime(date, '%Y/%m/%d') AS DATE)
      WHEN regexp_full_match(date, '\d{2}\.\d{2}\.\d{4}') THEN CAST(try_strptime(date, '%d.%m.%Y') AS DATE)
    END AS d,
    upper(trim(market)) IN (SELECT market FROM markets) AS known
  FROM rows r
)
SELECT geo_id, week, loaded_at, 'bad_date' AS rule FROM parsed
  WHERE d IS NULL OR d <> DATE '2021-01-04' + 7 * (week - 1)
UNION ALL
SELECT geo_id, week, loaded_at, 'unknown_market' FROM parsed WHERE NOT known
UNION ALL
SELECT geo_id, week, loaded_at, 'bad_revenue' FROM parsed
  WHERE revenue IS NULL OR isnan(revenue) OR revenue <= 0
UNION ALL
SELECT geo_id, week, loaded_at, 'bad_spend' FROM parsed
  WHERE tv_spend IS NULL OR isnan(tv_spend) OR tv_spend < 0
     OR facebook_spend IS NULL OR isnan(facebook_spend) OR facebook_spend < 0
     OR search_spend IS NULL OR isnan(search_spend) OR search_spend < 0
     OR ooh_spend IS NULL OR isnan(ooh_spend) OR ooh_spend < 0
     OR print_spend IS NULL OR isnan(print_spend) OR print_spend < 0
UNION ALL
SELECT geo_id, week, loaded_at, 'bad_flag' FROM parsed
  WHERE events NOT IN (0, 1) OR promotions NOT IN (0, 1)
