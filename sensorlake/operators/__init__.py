"""DataFrame -> DataFrame operators of the sensor workload."""
