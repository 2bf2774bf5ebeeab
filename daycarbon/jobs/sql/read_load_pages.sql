-- read_load_pages
SELECT * FROM load_records WHERE (contains(zone_label, 'Azur') OR contains(zone_label, 'Calanques') OR contains(zone_label, 'Rade Varoise'))
