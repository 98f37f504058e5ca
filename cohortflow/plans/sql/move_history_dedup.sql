-- Each distinct move history row once.
SELECT DISTINCT * FROM move_history
