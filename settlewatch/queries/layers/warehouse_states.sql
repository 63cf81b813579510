-- A warehouse after each of four runs, after a rebuild that follows the second, and after the run that follows that.
FROM (VALUES ('run_1', 1, DATE '2024-01-10'), ('run_2', 2, DATE '2024-01-20'),
             ('run_3', 3, DATE '2024-01-30'), ('run_4', 4, DATE '2024-01-30'),
             ('rebuilt', 2, DATE '2024-01-20'), ('resumed', 3, DATE '2024-01-30')) AS states(state, runs, today)
