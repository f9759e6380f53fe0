SELECT * FROM yellow_trips WHERE PULocationID = 132 OR DOLocationID = 132
