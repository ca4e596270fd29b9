-- The rows inside the fence of the main load.
SELECT r.* FROM $typed_rows r JOIN $usd_fence ON salary_in_usd BETWEEN low AND high
