SELECT DISTINCT page, split_part(page, '.', 1) AS lang FROM saved_totals
