-- Held-out count vectors whose predicted label differs from their label.
SELECT file, line_no, label, prediction, features FROM ({{naive_bayes_test_predictions}}) WHERE prediction <> label
