SELECT $violation_counts FROM rides
