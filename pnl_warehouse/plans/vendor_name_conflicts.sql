-- Vendor numbers recorded under more than one trimmed name.
WITH n AS (
    SELECT DISTINCT vendor_number, trim(vendor_name, ' ') AS name
    FROM purchase_lines WHERE vendor_number IS NOT NULL AND vendor_name IS NOT NULL
)
SELECT vendor_number, count(*) AS name_count, list_sort(list(name)) AS names
FROM n GROUP BY 1 HAVING count(*) >= 2
