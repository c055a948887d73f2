SELECT column_name, $statistics_of_amount FROM ($ride_measures) GROUP BY ALL
