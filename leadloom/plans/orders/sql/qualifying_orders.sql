SELECT * FROM purchases JOIN packages USING (package_id)
WHERE price > 0 AND category_status = 1 AND NOT contains(package_name, 'uni')
