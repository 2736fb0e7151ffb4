SELECT * FROM (VALUES ('early_signal', 0.75), ('normal', 1.25), ('flexible', 1.5)) t(scenario, k)
