-- Required columns of the landed panel: present, and of a numeric type.
WITH req(column_name) AS (
  VALUES ('market'), ('date'), ('week'), ('revenue'), ('tv_spend'), ('facebook_spend'), ('search_spend'),
    ('ooh_spend'), ('print_spend'), ('competitor_price'), ('events'), ('trend'), ('seasonality'), ('promotions')
), cols AS (
  SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'geo_weeks'
)
SELECT r.column_name, c.column_name IS NOT NULL AS present,
  coalesce(c.data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE', 'REAL')
    OR c.data_type LIKE 'DECIMAL%', false) AS numeric
FROM req r LEFT JOIN cols c ON c.column_name = r.column_name
