WITH parsed AS (
  SELECT point_id, TRY_CAST(nullif(regexp_extract(metadata_value, '-?[0-9]*[.]?[0-9]+', 0), '') AS DOUBLE) AS v
  FROM point_meta WHERE metadata_id = 624)
SELECT point_id, min(v) AS base, CAST(count(*) AS INTEGER) AS n_values, CAST(count(DISTINCT v) AS INTEGER) AS distinct_bases
FROM parsed GROUP BY ALL
