WITH named AS (
  SELECT *, lower(CASE WHEN action = 'add' THEN coalesce(alias, source) ELSE alias END) AS dataset FROM share_actions
), last AS (
  SELECT * FROM named WHERE dataset IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY share, dataset ORDER BY seq DESC) = 1
)
SELECT share, dataset, source, coalesce(is_schema, false) AS is_schema, coalesce(with_history, false) AS with_history,
       coalesce(filters, CAST([] AS STRUCT("column" VARCHAR, op VARCHAR, "value" VARCHAR)[])) AS filters, seq AS added_seq
FROM last WHERE action = 'add'
