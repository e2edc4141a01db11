-- The form is given, but is neither a notice nor an amendment.
form_type NOT IN ('D', 'D/A')
