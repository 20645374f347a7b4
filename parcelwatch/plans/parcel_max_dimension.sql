-- Largest side of each current parcel by the comparison chain height, width, else length (DuckDB).
SELECT DISTINCT tracking_number, venture, order_reference_number,
       CAST(CASE WHEN package_height >= package_width AND package_height >= package_length THEN package_height
                 WHEN package_width >= package_height AND package_width >= package_length THEN package_width
                 ELSE package_length END AS BIGINT) AS max_package_dimension_cm,
       package_weight_kg, chargeable_weight_kg
FROM parcels WHERE ds = (SELECT max(ds) FROM parcels)
