SELECT hour AS time_key, hour AS hour_24, format('{0:02d}:00-{0:02d}:59', hour) AS hour_label, daypart,
       hour BETWEEN 9 AND 18 AS is_business_hour
FROM (VALUES ('overnight', 0, 6), ('morning', 6, 11), ('lunch', 11, 14), ('afternoon', 14, 18),
             ('evening', 18, 23), ('late', 23, 24)) AS parts(daypart, starts, ends),
     range(starts, ends) AS hours(hour)
