-- uses: placed_rows
SELECT DISTINCT md5(city || governorate || country) AS location_id, city, governorate, country
FROM placed_rows
