-- Vendors of green trips.
SELECT DISTINCT VendorID AS vendorid,
       CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc.' ELSE 'Unknown' END AS vendor_name
FROM green_trips WHERE VendorID IS NOT NULL
