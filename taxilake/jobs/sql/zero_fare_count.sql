-- Yellow rows with a zero fare.
SELECT CAST(count(*) AS BIGINT) AS zero_fare_trips FROM yellow_trips WHERE fare_amount = 0
