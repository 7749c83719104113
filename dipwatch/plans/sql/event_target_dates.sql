-- The launch and patch days from the start of the run's window on.
SELECT * FROM target_date_union WHERE date >= DATE '2024-03-04'
