-- with: observations, readings
SELECT * FROM readings WHERE city IN (SELECT city FROM observations)
