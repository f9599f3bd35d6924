SELECT tag, date_trunc('month', creation_date)::DATE AS signup_month, count(*) AS users,
       count(*) FILTER (score600 >= 100) AS experts, experts / users AS expert_rate,
       avg(score600) AS mean_score, quantile_disc(score600, 0.5) AS median_score
FROM expert_scores
GROUP BY tag, signup_month
