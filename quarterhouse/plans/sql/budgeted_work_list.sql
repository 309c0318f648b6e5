SELECT * FROM queue WHERE priority <= 2000
