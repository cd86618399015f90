-- Control totals per product of the staging table and of the report that is made from it.
WITH staged AS (
    SELECT lower(rtrim(Product, ' ')) AS product, count(*) AS staging_rows,
           count(*) FILTER (DATE '2024-06-01' BETWEEN Effective_Date AND Expiration_Date
                            AND lower(rtrim(Product, ' ')) <> 'specie') AS kept_rows
    FROM {{exposure_staging_table}}
    GROUP BY 1
)
SELECT s.*, count(r.Product) AS report_rows, sum(r.Contents) AS contents,
       sum(r.EQ_Limit) AS eq_limit, sum(r.WS_Limit) AS ws_limit, sum(r.Flood_Limit) AS flood_limit
FROM staged s
LEFT JOIN {{exposure_report}} r ON lower(rtrim(r.Product, ' ')) = s.product
GROUP BY ALL
