SELECT * EXCLUDE (answer_ids) FROM ${recorded_passes}
