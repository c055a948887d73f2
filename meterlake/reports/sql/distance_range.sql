-- The distance bands, picked by how many of their bounds in miles a ride reaches.
['0-1 miles', '1-3 miles', '3-6 miles', '6-10 miles', '10+ miles'][
    1 + len([bound FOR bound IN [1, 3, 6, 10] IF trip_distance >= bound])
]
