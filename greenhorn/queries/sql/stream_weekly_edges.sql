SELECT tag, week, DATE '2008-07-31' + 7 * week::INT AS week_start, src, tar, weight
FROM contest_edges
