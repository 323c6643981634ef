-- Going through text rounds the shortest decimal form of the amount, not its binary value.
SELECT *, CASE
    WHEN abs(amount) < 0.001 THEN 0::DECIMAL(10, 2)
    WHEN abs(amount) < 99999999.995 THEN amount::VARCHAR::DECIMAL(10, 2)
END AS cents
FROM raw_orders
