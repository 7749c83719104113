-- All distinct launch and patch days.
SELECT * FROM launch_window UNION SELECT * FROM patch_window
