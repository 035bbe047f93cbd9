{{adjudicate_attempts}}
