-- Channel with the highest mean spend per market; tv expected.
WITH m AS (
  SELECT market, avg(tv_spend) AS tv, avg(facebook_spend) AS facebook, avg(search_spend) AS search,
    avg(ooh_spend) AS ooh, avg(print_spend) AS print
  FROM panel GROUP BY market
), t AS (
  SELECT market, tv,
    CASE
      WHEN tv >= facebook AND tv >= search AND tv >= ooh AND tv >= print THEN 'tv'
      WHEN facebook >= search AND facebook >= ooh AND facebook >= print THEN 'facebook'
      WHEN search >= ooh AND search >= print THEN 'search'
      WHEN ooh >= print THEN 'ooh'
      ELSE 'print'
    END AS top_channel,
    greatest(tv, facebook, search, ooh, print) AS top_mean
  FROM m
)
SELECT market, top_channel, top_mean, tv AS tv_mean, top_channel = 'tv' AS passed FROM t
