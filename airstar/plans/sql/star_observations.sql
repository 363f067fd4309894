-- with: observations, readings
SELECT * FROM observations WHERE city IN (SELECT city FROM readings)
