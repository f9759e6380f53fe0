-- Yellow trips per vendor name of the seed mapping.
SELECT CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                     WHEN 4 THEN 'Unknown/Other' END AS vendor_name,
       CAST(count(*) AS BIGINT) AS trips
FROM yellow_trips GROUP BY 1
