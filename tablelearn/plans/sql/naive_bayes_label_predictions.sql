-- file, line_no, label, prediction of the held-out count vectors.
SELECT file, line_no, label, prediction FROM ({{naive_bayes_test_predictions}})
