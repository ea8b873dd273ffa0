-- Whether a date is the first of a month, in any year.
(day($value) = 1)
