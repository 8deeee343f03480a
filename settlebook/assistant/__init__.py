"""Answer business questions with validated ad hoc SQL or predefined analyses."""
