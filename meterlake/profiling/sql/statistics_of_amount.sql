count(amount) AS count,
round(avg(amount), 2) AS mean,
round(stddev_samp(amount), 2) AS stddev,
round(min(amount), 2) AS min,
round(max(amount), 2) AS max
