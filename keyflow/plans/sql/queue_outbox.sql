-- Records of the driver table topic addressed to an exchange and routing key.
WITH -- include: results
SELECT topic, "partition", "offset", 'driver-activity' AS exchange, 'qstore2' AS routing_key, value
FROM res WHERE topic = 'driver-activity-qstore2-changelog'
