SELECT * EXCLUDE (split) FROM ${frozen_frequency_features} WHERE split = 'test'
