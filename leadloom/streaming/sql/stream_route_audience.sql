SELECT * FROM {{route_audience}}
